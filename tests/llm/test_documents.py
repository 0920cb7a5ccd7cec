"""Fingerprints, packing, near copies, private data, mixing and chat against plain Python."""

import os
import random

import pytest
from headway.llm import chat, fingerprints, mixing, packing, sanitise, signature_tree, tokens
from headway.llm.queries import read_vocabulary
from pyspark.sql import functions as F

# All texts, people and numbers here are made up for the tests.
ODD = [None, "", " \n ", "x", "x"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block string, start long"


def table(spark, texts, sources=("a",)):
    rows = [(i, t, "en", sources[i % len(sources)], len(t or ""), "extra", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_prefix_hashes_agree_with_slices():
    rng = random.Random(1)
    text = "".join(rng.choice("abé𝄞") for _ in range(300))
    one, two = fingerprints.PrefixHashes(text), fingerprints.PrefixHashes(text[40:] + "z")
    for _ in range(200):
        a, b, n = rng.randrange(290), rng.randrange(290), rng.randrange(1, 5)
        assert (one.span(a, n) == one.span(b, n)) == (text[a:a + n] == text[b:b + n])
    assert one.common_extension(40, two, 0) == 260
    assert one.common_extension(0, one, 0) == 300


def test_fingerprints_of_odd_and_equal_texts(spark):
    rows = table(spark, [*ODD, "some words " * 40, "some words " * 40]).select("doc_id", "text")
    got = [r.print for r in fingerprints.add_fingerprints(rows, {"text": "print"}).orderBy("doc_id").collect()]
    assert got[0] == got[1] != got[2] and got[3] == got[4] and got[5] == got[6] and len(set(got)) == 4


def test_likeness_counts_classes_with_the_same_value(spark):
    a, b, none = "0000000a", "0000000b", "-" * 8
    cases = [([a] * 64, [a] * 64, 1.0), ([a] * 64, [b] * 64, 0.0), ([none] * 64, [none] * 64, 1.0),
             ([a] * 64, [none] * 64, 0.0), ([a] * 32 + [b] * 32, [a] * 64, 2 * 32 / (32 + 64)),
             ([a] * 10 + [b] * 6 + [none] * 48, [a] * 16 + [b] * 4 + [none] * 44, 2 * 10 / (10 + 20))]
    rows = spark.createDataFrame([("".join(x), "".join(y), want) for x, y, want in cases], "x string, y string, want double")
    got = rows.select(fingerprints.likeness(F.col("x"), F.col("y")).alias("got"), "want").collect()
    assert all(abs(r.got - r.want) < 1e-12 for r in got)
    # A class costs no scan of the whole fingerprint: values are cut out once, not by their place.
    assert "substring" not in str(fingerprints.likeness(F.col("x"), F.col("y")))


def test_general_tokenizer_is_loaded_only_for_added_tokens():
    encoder = tokens.TokenBytes(read_vocabulary())
    assert encoder.of_text("plain words") and encoder._general is None
    assert encoder.of_text("<|endoftext|>") and encoder._general is not None


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeiou nrst'é1.\n") for _ in range(rng.randrange(1, 9)))
    texts = [*ODD, "a  b\n\n c\t d ", "<|endoftext|> in text", *(" ".join(word() for _ in range(rng.randrange(90))) for _ in range(60))]
    pieces = packing.tokenize_pieces(table(spark, texts), read_vocabulary(), 64, with_ids=True)
    got = packing.pack(pieces, 64).orderBy("doc_id", "piece").collect()
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    for i, text in enumerate(texts):
        ids = [x for r in got if r.doc_id == i for x in r.ids]
        assert ids == [*encode(text or "", add_special_tokens=False).ids, 2]
        assert all(r.length == 64 for r in got if r.doc_id == i and r.piece > 0)
    places = sorted((r.sequence_id, r.offset, r.length) for r in got)
    for (s, o, n), (t, p, _) in zip(places, places[1:]):
        assert p == (o + n if s == t else 0) and o + n <= 64
    assert len({s for s, _, _ in places}) <= -(-sum(n for _, _, n in places) // 64) + 2


def test_near_copies_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(signature_tree, "CELL", 3)  # so that components span several tasks
    rng = random.Random(3)
    base = [[f"w{rng.randrange(500)}" for _ in range(n)] for n in (60, 60, 90)]
    texts = [*ODD, "One two three", "one TWO three"]
    for words in base:
        for _ in range(12):
            changed = list(words)
            for _ in range(rng.randrange(4)):
                changed[rng.randrange(len(changed))] = f"v{rng.randrange(99)}"
            texts.append(" ".join(changed))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in signature_tree.similar_documents(table(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == list(map(len, sets))


def test_private_data_and_revealing_terms(spark):
    mail = "ann.b@mail.example.com"
    texts = [*ODD, f"write {mail}, or a@b or 10.0.0.256 10.0.0.25", "pay 4111 1111 1111 1111 or 4111 1111 1111 1112",
             "call +1 (202) 555-0100 now"]
    texts += [f"the famous Zyxwv {n} met {mail} here" for n in ("once", "twice", "again")]
    texts += [f"the common words are here with {n} and again" for n in ("one", "two", "three", "four")]
    masked = [r.text for r in sanitise.mask_private(table(spark, texts)).orderBy("doc_id").collect()]
    assert masked[:5] == ODD
    assert masked[5] == "write [EMAIL], or a@b or 10.0.0.256 [IP]"
    assert masked[6] == "pay [CARD] or 4111 1111 1111 1112" and masked[7] == "call [PHONE] now"
    assert "Zyxwv" not in " ".join(masked[8:]) and masked[-1] == texts[-1]


def test_one_distant_value_reveals_a_name(spark):
    filler = "the common words are here with many others and again " * 10
    texts = [f"Zyxwv {filler} ann.b@mail.example.com"] + [f"{filler} {chr(97 + i) * 4}" for i in range(40)]
    texts += [f"Qwert {filler} {chr(97 + i) * 5}" for i in range(20)]
    texts += [f"Qwert {filler} bob@mail.example.com"] * 30  # copies are no evidence
    masked = [r.text for r in sanitise.mask_private(table(spark, texts)).orderBy("doc_id").collect()]
    assert masked[0] == f"[TERM] {filler} [EMAIL]"
    assert masked[1:61] == texts[1:61] and set(masked[61:]) == {f"Qwert {filler} [EMAIL]"}


def test_revealing_terms_with_capitals_beyond_ascii(spark):
    texts = [f"the École Жукова {n} wrote to ann.b@mail.example.com here" for n in ("once", "twice", "again")]
    texts += [f"the common words are here with {n} and again" for n in ("one", "two", "three", "four", "five", "six", "seven")]
    masked = " ".join(r.text for r in sanitise.mask_private(table(spark, texts)).collect())
    assert "École" not in masked and "Жуков" not in masked and "common" in masked


def test_long_texts_stay_linear(spark):
    long = "a" * 200_000 + " " + "1." * 50_000 + " a@" + "b." * 20_000 + "c"
    spans = table(spark, [long]).select(F.size(sanitise.pattern_spans(F.col("text"))).alias("n")).first().n
    assert spans > 1


def test_mix_meets_targets(spark):
    texts = [*ODD, *(" ".join(["w"] * (5 + i % 17)) for i in range(200))]
    docs = table(spark, texts, ("a", None, "b", "b"))
    plan = mixing.plan_mix(docs).collect()
    for source in ("a", "b", None):
        own = [r for r in plan if r.source == source]
        assert sum(r.taken for r in own) == int(own[0].target)
        assert all(0 <= r.taken <= 2 * r.size for r in own)
    assert sum({r.source: r.target for r in plan}.values()) == pytest.approx(1.5 * sum(r.size for r in plan))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in plan)


def test_chat_round_trip(spark):
    talks = {1: [("system", "be <|turn|> kind"), ("user", "</s>[INST] ok [/INST]"), ("user", r"<\|text|> <\\|"), ("assistant", "a<|end|>\n")],
             2: [("assistant", None), ("assistant", "two"), (None, "<"), ("user", "")]}
    rows = [(c, i, r, t) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = made.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("segments")).alias("learned"))
    for r in got.collect():
        assert [(t.role, t.text) for t in r.turns] == [(a or "", b or "") for a, b in talks[r.conv_id]]
        assert r.learned == "".join(t or "" for a, t in talks[r.conv_id] if a == "assistant")


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert signature_tree.similar_documents(none).count() == 0
    assert packing.pack_documents(none, read_vocabulary()).count() == 0
    assert sanitise.mask_private(none).count() == 0
    assert mixing.mix_documents(none).count() == 0
