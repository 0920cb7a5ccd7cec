"""The corpus queries, read from a folder of tables, against plain Python."""

import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from headway.llm import queries

# All texts, people, addresses and numbers here are made up for the tests.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " \n ", "x", "x"]


def write(spark, folder, rows):
    spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t, lang, source in rows], SCHEMA).write.parquet(
        f"{folder}/documents.parquet")


def by_id(rows):
    rows = rows.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


DIGITS = lambda value: re.sub("[^0-9]", "", value)
KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(DIGITS(v)) <= 19 and luhn(DIGITS(v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(DIGITS(v)) <= 15),
}


def test_private_spans(spark, scratch):
    rng = random.Random(1)
    parts = ["jo@made-up.example", "a.b@c", "@", ".", "10.0.0.7", "256.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+49 (30) 123-4567", "+1 2", "12", "-", " ", " ", "é𝄞", "word", "+", "007.1.02.3", "5500000000000004"]
    texts = [*ODD, *("".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(300))]
    write(spark, scratch, [(i, t, "en", "a") for i, t in enumerate(texts)])
    got = by_id(queries.private_spans(spark, scratch))
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        spans = [(kind, *m.span()) for kind, (pattern, valid) in KINDS.items()
                 for m in re.finditer(pattern, text or "") if valid(m[0])]
        counts = Counter(kind for kind, _, _ in spans)
        written = ["{}:{}:{}".format(*s) for s in spans]
        assert [got[i][f"n_{kind}"] for kind in KINDS] == [counts[kind] for kind in KINDS], text
        assert got[i].base_sha256 == sha256(",".join(written).encode()).hexdigest(), text
        assert set(written) <= set(got[i].spans.split(",")) | {""}


def test_source_mix_targets(spark, scratch):
    rng = random.Random(2)
    names = ["b", "a", None, "é", "Z"]
    rows = [(i, t, "en", "a") for i, t in enumerate(ODD)]
    # The first source by code point is small, so it stops at twice its size and the others share the rest.
    rows += [(i, "w " * rng.randrange(1, 40), "en", rng.choices(names, [9, 5, 5, 3, 1])[0]) for i in range(10, 400)]
    write(spark, scratch, rows)
    size = Counter()
    for _, text, _, source in rows:
        size[source] += len(re.findall("[^\x20\x09-\x0d]+", text or ""))
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, left, free = {}, 1.5 * sum(size.values()), set(order)
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 2 * size[s]}
        target |= {s: 2 * size[s] for s in full} if full else share
        left -= sum(2 * size[s] for s in full)
        free = free - full if full else set()
    got = by_id(queries.source_mix(spark, scratch))
    taken = Counter()
    for i, text, _, source in rows:
        assert got[i].size == len((text or "").split()) and got[i].source_size == size[source]
        assert got[i].target == pytest.approx(target[source]) and 0 <= got[i].taken <= 2 * got[i].size
        taken[source] += got[i].taken
    assert target["Z"] == 2 * size["Z"] and all(abs(taken[s] - target[s]) <= 1 for s in order)


def test_held_out_labels_are_never_learned(spark, scratch):
    rng = random.Random(3)
    parts = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ein"]}  # two made-up languages
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 0
    rows = []
    for i in range(150):
        lang = ("aa", "bb")[i % 2]
        text = " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30))
        rows.append((i, text, "never learned" if held(i) else lang, "a"))
    write(spark, scratch, [*rows, (900, None, "aa", "a"), (901, "12 !", None, None)])
    got = by_id(queries.predicted_languages(spark, scratch))
    assert all(r.held_out == held(i) and 0 <= r.score <= 1 for i, r in got.items())
    assert got[900].lang_pred == got[901].lang_pred == "und"
    tested = [i for i in range(150) if held(i)]
    assert {got[i].lang_pred for i in range(150)} == {"aa", "bb"}
    assert sum(got[i].lang_pred == ("aa", "bb")[i % 2] for i in tested) >= 0.9 * len(tested)


def test_packed_sequences(spark, scratch):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    texts = [*ODD, *(" ".join(rng.choices(["some", "words", "ünd", "42"], k=rng.choice([3, 200, 900, 3000]))) for _ in range(40))]
    write(spark, scratch, [(i, t, "en", "a") for i, t in enumerate(texts)])
    pieces, places = {}, {}
    for r in queries.packed_sequences(spark, scratch).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY)).encode
    for i, text in enumerate(texts):
        ids, at = [*encode(text or "", add_special_tokens=False).ids, 2], 0
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and (len(ids) > 1024 or len(own) == 1)
        for r in own:
            assert r.start == at and r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids) and all(r.length == 1024 for r in own[1:])
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 1024
