"""Readers: named tables, upload routing, CSV lines and workbook cells."""
