"""Token pieces, packing, token files and personal identifiers against plain statements of their rules."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablelens.llm import encoding, identifiers, packing, token_files
from tablelens.llm.encoding import token_pieces, tokenizer_path

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Texts made up for the tests; no address, number or person in them is real.
TEXTS = [None, "", " ", "plain words", "two  spaces\n\nand lines\t", "café    你好 \U0001f600!", "it's <|endoftext|> here", " lead", "trail \n", "x" * 5000, "word " * 9000]


def rows_of(spark, texts):
    return spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece int, ids string").repartition(3)


def encode(name, text, special_as_text=False):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = special_as_text
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_join_to_the_encoded_text(spark, name, special_as_text):
    pieces = token_pieces(rows_of(spark, TEXTS), tokenizer_path(name), 7, 4096, special_as_text=special_as_text).collect()
    assert all(p["length"] == 4096 or p["length"] < 4096 and p["start"] == 4096 * p["piece"] for p in pieces)
    for i, text in enumerate(TEXTS):
        own = sorted((p["piece"], p["ids"]) for p in pieces if p["doc_id"] == i)
        assert np.frombuffer(b"".join(ids for _, ids in own), "<u4").tolist() == [*encode(name, text, special_as_text), 7]


def test_packing_leaves_no_gap_and_few_sequences(spark):
    rng = random.Random(4)
    lengths = [rng.choice([100, 100, rng.randrange(1, 60), 37, 51]) for _ in range(3000)] + [0, None, 101]
    pieces = spark.createDataFrame([(i % 50 or None, 0, n, "x") for i, n in enumerate(lengths)], "doc_id long, piece int, length long, _row string").repartition(7)
    packed = packing.pack(pieces, 100).collect()
    assert sorted(str(r["length"]) for r in packed) == sorted(map(str, lengths))
    sequences = {}
    for r in packed:
        if r["length"] in (0, None, 101):
            assert r["sequence_id"] is None and r["offset"] is None
        else:
            sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1].tolist()] and ends[-1] <= 100
    gaps = []
    for n in sorted((n for n in lengths if n and n <= 100), reverse=True):
        fitting = [g for g in gaps if g >= n]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else 100) - n)
    assert len(sequences) <= len(gaps)
    assert packing.pack(pieces.limit(0), 100).count() == 0


def test_packing_keeps_columns_of_any_name(spark):
    names = ["piece", "fits", "place", "_fits", "_place", "_row", "a.b", "offset"]
    pieces = spark.createDataFrame([(i, 10, *map(str, range(8))) for i in range(20)], ["doc_id", "length", *names])
    packed = packing.pack(pieces, 100)
    assert packed.columns == [*pieces.columns[:-1], "sequence_id", "offset"]
    assert sorted(tuple(r)[:-2] for r in packed.collect()) == [(i, 10, *map(str, range(7))) for i in range(20)]


def test_the_encoder_forgets_and_learns_again(monkeypatch):
    monkeypatch.setattr(encoding, "_KNOWN_UNITS", 10)
    encoder = encoding.TextEncoder(tokenizer_path("byte_bpe_50k.json"))
    for texts in (TEXTS, ["word again", None, "it's new"], TEXTS[::-1], [f"w{i} word" for i in range(30)], TEXTS):
        ids, starts = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [encode("byte_bpe_50k.json", text) for text in texts]


@pytest.mark.parametrize("dtype", ["<u4", "<u2"])
def test_token_files_hold_all_documents_in_order(spark, scratch, dtype):
    rows = rows_of(spark, TEXTS)
    files = token_files.write_token_files(rows, scratch, tokenizer_path("byte_bpe_50k.json"), 2, dtype)
    found = sorted(token_files.read_token_files(spark, files).collect())
    start = 0
    for r, text in zip(found, TEXTS, strict=True):
        ids = [*encode("byte_bpe_50k.json", text), 2]
        assert (r["start"], r["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        start += len(ids)
    assert sum(os.path.getsize(f"{path}.ids") for path, *_ in files.parts) == start * np.dtype(dtype).itemsize


def test_token_files_with_repeated_and_missing_ids(spark, scratch):
    rows = spark.createDataFrame([(5, "b"), (5, "a a"), (None, "c"), (-3, "")], "doc_id long, text string")
    files = token_files.write_token_files(rows, scratch, tokenizer_path("byte_bpe_50k.json"), 2)
    found = sorted(token_files.read_token_files(spark, files).collect(), key=lambda r: r["start"])
    assert [(r["doc_id"], r["n_tokens"]) for r in found] == [(None, 2), (-3, 1), (5, 3), (5, 2)]
    assert zlib.crc32(found[1]["ids"]) == zlib.crc32(b"\x02\0\0\0")
    empty = token_files.write_token_files(rows.limit(0), scratch, tokenizer_path("byte_bpe_50k.json"), 2)
    assert token_files.read_token_files(spark, empty).count() == 0


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    out = []
    for order, (kind, form) in enumerate(FORMS.items(), 1):
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                     "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if valid:
                out.append((order, *m.span(), m[0]))
    return out


def test_fixed_forms_match_the_plain_patterns(spark):
    rng = random.Random(6)
    parts = ["a.b@c-d.org", "@", ".", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "256.1.1.1", "1.2.3.4.5.6.7.8", "+44 (0)20 7946-0958",
             "+1", "\U0001f600", " ", "\n", "7", "x@y", "_", "0005.6.7.8", "+", "-", "(", "word", "١"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(400)] + [None, "", "1" * 3000, "a" * 3000 + "@", "1 " * 3000]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, email string, key int").repartition(3)
    found = {r["doc_id"]: [tuple(s) for s in r["base"]] for r in identifiers.find_identifiers(docs).collect()}
    assert found == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_contexts_of_seeds_find_other_forms(spark):
    texts = [f"Order {i} came.\nplease call +44 20 7946 {1000 + i} today" for i in range(60)]
    texts += ["They said: please call 020-7946-x77 now", "The room 101-b was empty, and nobody came"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in identifiers.find_identifiers(docs).collect()}
    assert [s["value"] for s in found[60]["spans"]] == ["020-7946-x77"] and not found[60]["base"]
    assert not found[61]["spans"]
    assert all(found[i]["spans"] == found[i]["base"] for i in range(60))


def test_contexts_find_numbers_in_groups_and_spelled_addresses(spark):
    found_there = ["020 7946 0123", "(555) 123-4567", "jane(at)example.org", "jane@localhost", "01 23 45 67 89"]  # all made up
    texts = [f"Order {i} came.\nplease call +44 20 7946 {1000 + i} today" for i in range(60)]
    texts += [f"You may please call {value}, or write." for value in found_there]
    texts.append("x" * 200 + f"call {found_there[0]}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in identifiers.find_identifiers(docs).collect()}
    for i, value in enumerate(found_there, 60):
        assert [(s["value"], s["start"], s["end"]) for s in found[i]] == [(value, 20, 20 + len(value))]
    assert not found[65]


def test_identifiers_of_repeated_and_missing_rows(spark):
    docs = spark.createDataFrame([(1, "a@b.org"), (1, "a@b.org"), (1, "none"), (None, "a@b.org")], "doc_id long, text string")
    assert sorted(len(r["base"]) for r in identifiers.find_identifiers(docs).collect()) == [0, 1, 1, 1]
    assert identifiers.find_identifiers(docs.limit(0)).count() == 0


def test_long_runs_take_linear_time(spark):
    texts = ["1" * 2_000_000, "a" * 2_000_000 + "@", "+1" * 500_000, "1 " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert [r["base"] for r in identifiers.find_identifiers(docs).collect()] == [[]] * 4
