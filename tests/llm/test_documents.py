"""Document operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendscope.llm.components import connected_components
from spendscope.llm.language import fit_language_model, identify_language
from spendscope.llm.packing import Bins, pack, pack_documents
from spendscope.llm.personal import find_personal_data, fit_personal_field
from spendscope.llm.personal import pattern_spans as personal_patterns
from spendscope.llm.quality_rules import judge_quality
from spendscope.llm.secrets import find_secrets, fit_secret_field, redact
from spendscope.llm.secrets import pattern_spans as secret_patterns
from spendscope.llm.simhash import first_of_each_group, near_duplicates
from spendscope.llm.word_ids import tokenizer_path

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = "the river runs past the old mill and on to the sea where ships wait for the tide to turn"
ODD = [None, "", " \n\t", "one", "a b", "x" * 50_000, PLAIN, PLAIN, PLAIN.upper(), "\n".join([PLAIN] * 3), "é ü ñ " * 9]


def table(spark, texts):
    """Ids, texts and columns whose names the operators use too."""
    return spark.createDataFrame([(n, t, "mine") for n, t in enumerate(texts)], "doc_id long, text string, kept string")


def fingerprint(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    random = np.random.default_rng(1)
    base = [str(w) for w in random.integers(0, 10**6, 400)]
    near = [" ".join([*base[:n], "changed", *base[n + 1 :]]) for n in range(0, 400, 10)]
    texts = [*ODD, " ".join(base), *near]
    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[k] for k in range(len(texts)) if (prints[n] ^ prints[k]).bit_count() <= 2) for n in range(len(texts))]
    found = near_duplicates(table(spark, texts)).collect()
    assert {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in found} == {n: (prints[n], group[n]) for n in range(len(texts))}
    assert len(set(group)) < len(texts) - 5
    assert {r["doc_id"] for r in first_of_each_group(table(spark, texts)).collect()} == set(group)
    assert near_duplicates(table(spark, [])).count() == 0


def test_one_row_stays_of_each_group_whatever_its_ids(spark):
    rows = [(None, "alone and without an id"), (None, PLAIN), (7, PLAIN), (7, PLAIN), (7, PLAIN.upper()), (9, PLAIN), (None, "b " * 9), (None, "b " * 9), (7, "another text under the same id")]
    found = [tuple(r) for r in first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted((i or 0, t.lower()) for i, t in found) == [(0, "alone and without an id"), (0, "b " * 9), (7, "another text under the same id"), (7, PLAIN)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(60)] + [(100, 101), (101, 100)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    assert found == {n: 0 for n in range(61)} | {100: 100, 101: 100}


def test_quality_counts_equal_brute_force(spark):
    texts = [*ODD, "a b c d e f a b c d e g a b c d e", "#x *y " * 20, "w " * 30]
    for row in judge_quality(table(spark, texts)).collect():
        text = texts[row["doc_id"]] or ""
        words = WORDS.findall(text)
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(i, i + 5)}
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert row["kept"] == (text in (PLAIN, PLAIN.upper()))


def test_language_of_unseen_texts(spark):
    made = np.random.default_rng(2)
    sounds = {"xx": ["kra", "tok", "zug", "bor"], "yy": ["lia", "mei", "sou", "nae"]}
    text = lambda lang: " ".join("".join(made.choice(sounds[lang], 3)) for _ in range(20))
    learned = [(text(lang), lang) for lang in ("xx", "yy") for _ in range(60)]
    model = fit_language_model(*map(list, zip(*learned, strict=True)))
    rows = [(text("xx"), "xx"), (text("yy"), "yy"), (None, "und"), ("12 !", "und"), ("", "und")]
    found = identify_language(spark.createDataFrame(rows, "text string, score string"), model).collect()
    assert [r["lang_pred"] for r in found] == ["xx", "yy", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found) and [r["rejected"] for r in found] == [False, False, True, True, True]
    assert identify_language(spark.createDataFrame(rows, "text string, score string"), fit_language_model([], [])).where("rejected").count() == 5


def test_texts_in_a_language_that_was_not_learned_are_rejected(spark):
    made = np.random.default_rng(9)
    sounds = {"xx": ["kra", "tok", "zug", "bor"], "yy": ["lia", "mei", "sou", "nae"], "zz": ["pfe", "wys", "chi", "dju"]}
    text = lambda lang, words: " ".join("".join(made.choice(sounds[lang], 3)) for _ in range(words))
    for learned in (["xx"], ["xx", "yy"]):
        known = [(text(lang, int(made.integers(5, 80))), lang) for lang in learned for _ in range(100)]
        model = fit_language_model(*map(list, zip(*known, strict=True)))
        rows = [(text(lang, words), lang) for lang in sounds for words in (10, 40, 20_000) for _ in range(5)]
        found = identify_language(spark.createDataFrame(rows, "text string, lang string"), model).collect()
        assert all(r["rejected"] for r in found if r["lang"] not in learned)
        assert sum(r["rejected"] for r in found if r["lang"] in learned) <= 1


# Made-up credentials and contact data, for these tests only.
HEX = "0123456789abcdef0123456789abcdef"
SECRET = f'and then token = "{HEX}" came up in the old log of the mill by the river'
CONTACT = "write to ann.lee@mail.example.com or call +1 (212) 555-0147 by noon and ask for the old miller"


def test_secrets_are_found_and_masked(spark):
    assert [(s.kind, SECRET[s.start : s.end]) for s in secret_patterns(SECRET)] == [("assign", f'token = "{HEX}'), ("hex", HEX)]
    assert secret_patterns("token: token: abcdefgh") == []  # the short match takes the name with it
    field = fit_secret_field([SECRET.replace("old", f"old{n}") for n in range(40)] + [PLAIN + f" {n}" for n in range(40)])
    # A made-up key that no pattern knows.
    texts = [*ODD, SECRET, "we left 9f8e7d6c5b4a39281706 on the table of the old mill by the river"]
    found = {r["doc_id"]: r for r in redact(find_secrets(table(spark, texts), field)).collect()}
    assert all(not found[n]["secrets"] and found[n]["text"] == texts[n] for n in range(len(ODD)))
    assert found[len(ODD)]["text"] == 'and then [SECRET]" came up in the old log of the mill by the river'
    assert found[len(ODD) + 1]["text"] == "we left [SECRET] on the table of the old mill by the river"
    assert find_secrets(table(spark, []), field).count() == 0


def test_secrets_that_no_pattern_knows_are_told_from_words_that_look_alike(spark):
    made = np.random.default_rng(12)
    field = fit_secret_field([f"{PLAIN} {n} {PLAIN}" for n in range(600)])
    # Made-up secrets, and harmless words of forms that the field did not learn from.
    letters = list("abcdefghjkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789")
    secrets = ["".join(made.choice(letters, 30)) for _ in range(100)]
    harmless = ["invoice-2024-draft.docx", "2nd-generation-drive", "12/10/2026-14/10/2026", "photo000123.jpeg", "conference2026", "https://a.example/x1y2z3x1y2z3"]
    texts = [f"they wrote {word} on the door of the mill and left" for word in [*secrets, *harmless]]
    found = {r["doc_id"]: r["secrets"] for r in find_secrets(table(spark, texts), field).collect()}
    exact = [n for n in range(100) if [(s["start"], s["end"]) for s in found[n]] == [(11, 41)]]
    assert len(exact) >= 90
    assert not any(found[100 + n] for n in range(len(harmless)))


def test_personal_data_by_pattern_and_by_link(spark):
    assert [(s.kind, CONTACT[s.start : s.end]) for s in personal_patterns(CONTACT)] == [("email", "ann.lee@mail.example.com"), ("phone", "+1 (212) 555-0147")]
    card = "4539578763621486"  # a made-up number with a right check digit
    assert [s.kind for s in personal_patterns(f"10.0.0.256 1.2.3.4 {card} {card[:-1]}7 a@b")] == ["ip"]
    assert [s.kind for s in personal_patterns(f"pay {card}, not {card[:-1]}7")] == ["card"]
    field = fit_personal_field([CONTACT.replace("0147", f"0{n}") for n in range(100, 160)] + [f"{PLAIN} {n}" for n in range(100, 160)])
    texts = [*ODD, CONTACT, CONTACT + ", that is 555-0147 again"]
    found = {r["doc_id"]: [s["kind"] for s in r["personal"]] for r in find_personal_data(table(spark, texts), field).collect()}
    assert all(found[n] == [] for n in range(len(ODD)))
    assert found[len(ODD)] == ["email", "phone"] and found[len(ODD) + 1] == ["email", "phone", "phone+"]


def test_a_number_shown_once_as_a_phone_is_known_wherever_it_repeats(spark):
    # Made-up numbers.
    shown, bare = "tel: +12125550{} by noon", "then 12125550{} came up"
    learned = [shown.format(n) for n in range(100, 400)] + [bare.replace(" ", " +", 1).format(n) for n in range(100, 120)] + [bare.format(n) for n in range(100, 190)]
    repeated = " ".join([bare.format(147)] * 40)
    texts = [repeated.replace("then", "tel:", 1), bare.format(147)]
    found = {r["doc_id"]: [s["kind"] for s in r["personal"]] for r in find_personal_data(table(spark, texts), fit_personal_field(learned)).collect()}
    assert found == {0: ["phone+"] * 40, 1: []}


def test_packing_keeps_everything_and_every_constraint(spark):
    made = np.random.default_rng(3)
    rows = [(n, int(made.integers(1, 250)), f"s{n % 7 if n % 3 else 0}", int(n % 40)) for n in range(2000)] + [(2000, 950, None, 5), (2001, 0, "s1", 1)]
    df = spark.createDataFrame(rows, "doc_id long, n_tokens long, source string, cluster long")
    pieces = pack(df, 2000, sequence_tokens=300).collect()
    assert {d: sum(p["n_tokens"] for p in pieces if p["doc_id"] == d) for d in (0, 1, 2000)} == {0: rows[0][1], 1: rows[1][1], 2000: 950}
    assert sum(p["n_tokens"] for p in pieces) == sum(r[1] for r in rows)
    sequences: dict[int, list] = {}
    for piece in pieces:
        sequences.setdefault(piece["sequence"], []).append(piece)
    for own in sequences.values():
        end = 0
        for piece in sorted(own, key=lambda p: p["offset"]):
            assert piece["offset"] == end
            end += piece["n_tokens"]
        assert end <= 300
        for column in (2, 3):
            assert len({rows[p["doc_id"]][column] for p in own}) == len(own)
    assert pack(df.where(F.lit(False)), 0).count() == 0


def test_many_documents_of_one_source_are_packed_quickly(spark):
    made = np.random.default_rng(4)
    bins, began = Bins(2048), time.monotonic()
    sizes = sorted(made.integers(1, 1500, 50_000).tolist(), reverse=True)
    assert len({bins.put(size, 1, 1 << n % 256)[0] for n, size in enumerate(sizes)}) == 50_000
    assert time.monotonic() - began < 60
    df = spark.createDataFrame([(n, 100, "only", n) for n in range(500)], "doc_id long, n_tokens long, source string, cluster long")
    assert pack(df, 500, sequence_tokens=1000, source=None).select("sequence").distinct().count() < 70


def test_near_copies_from_different_sources_never_share_a_sequence(spark):
    made = np.random.default_rng(5)
    base = [str(w) for w in made.integers(0, 10**6, 120)]
    near = [" ".join([*base[:n], "changed", *base[n + 1 : 100], "again", *base[101:]]) for n in range(0, 90, 10)]
    others = [" ".join(map(str, made.integers(0, 10**6, 20))) for _ in range(20)]
    rows = [(n, t, f"s{n}") for n, t in enumerate([*near, *others, None, "", "one two"])]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), tokenizer_path(), end_id=1).collect()
    assert {p["doc_id"] for p in pieces} == set(range(len(rows)))
    assert len({p["sequence"] for p in pieces if p["doc_id"] < len(near)}) == len(near)
    assert len({p["sequence"] for p in pieces}) == len(near)


def test_sequences_hold_the_masked_text(spark):
    field = fit_secret_field([SECRET.replace("old", f"old{n}") for n in range(40)] + [PLAIN + f" {n}" for n in range(40)])
    long = " ".join([PLAIN] * 150)
    rows = [(0, SECRET, "a"), (1, long, "b"), (None, "no id", "c"), (None, None, "d")]
    masked = redact(find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), field))
    pieces = pack_documents(masked, tokenizer_path(), end_id=1).orderBy("doc_id", "piece").collect()
    assert all(len(p["token_ids"]) == p["n_tokens"] for p in pieces)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids = lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    own = lambda doc_id: [i for p in pieces if p["doc_id"] == doc_id for i in p["token_ids"]]
    assert own(0) == ids(SECRET.replace(f'token = "{HEX}', "[SECRET]"))
    assert own(1) == ids(long) and len(own(1)) > 2048
    assert sorted(p["token_ids"] for p in pieces if p["doc_id"] is None) == sorted([ids("no id"), [1]])


@pytest.mark.parametrize("distance", [1, 8])
def test_simhash_refuses_distances_without_whole_halves(spark, distance):
    with pytest.raises(ValueError, match="max_distance"):
        near_duplicates(table(spark, ODD), max_distance=distance)
