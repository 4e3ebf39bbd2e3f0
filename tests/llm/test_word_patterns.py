"""Spelling variants, repeated passages and quality rules against brute force.

All texts here are made up for the tests, misspelled and corrupted ones included.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from shelfscope.llm import periodic_runs, quality_rules, spelling_variants

SCHEMA = "doc_id bigint, text string, word string, n string, runs string, signature string"
SYLLABLES = [a + b for a in ("ka", "lo", "mi", "ne") for b in ("ta", "po", "dal", "é")]


def misspelled(rng: random.Random, word: str) -> str:
    at = rng.randrange(len(word) + 1)
    return rng.choice([word, word, word[:at] + word[at + 1 :], word[:at] + rng.choice("aeé") + word[at:], word[:at] + "o" + word[at + 1 :]])


def text_of(seed: int) -> str:
    rng = random.Random(seed)
    words = [misspelled(rng, rng.choice(SYLLABLES) + rng.choice(SYLLABLES[:3])) for _ in range(rng.randint(0, 90))]
    if seed % 3 == 0:
        words += words[: rng.randint(1, 7)] * rng.randint(2, 8)
    between = [" ", " ", "\n", "\t "] + [". ", " # "] * (seed % 3 > 0)
    return "".join(w + rng.choice(between) for w in words)


ODD = [None, "", " \n\t", "a", "x" * 50_000, "na " * 3_000, ("ka lo mi " * 5_000), "Ünïcode ß 中文 текст", "a\x0bb\x0cc\xa0d", "line\nline\nline"]
TEXTS = ODD + [text_of(i) for i in range(60)] + [text_of(3), text_of(3)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "w", "n", "r", "s") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def test_variants_match_all_pairs(docs):
    n: Counter = Counter()
    for t in TEXTS:
        n.update("".join(c.lower() if c.isascii() else c for c in w) for w in re.findall("[A-Za-z\xc0-\xff]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}

    def close(a: str, b: str) -> bool:
        short, long = sorted((a, b), key=len)
        if len(short) == len(long):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    near = {w: [v for v in n if close(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    got = spelling_variants.spelling_variants(docs).collect()
    want = {w: (form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}
    assert sum(f is not None for f in form.values()) > 20
    assert len(got) == len(want) and {r.word: tuple(r)[1:] for r in got} == want


def test_chains_of_forms_lead_to_their_end(spark):
    chain = spark.createDataFrame([(f"w{i:02}", f"w{i + 1:02}") for i in range(40)], "word string, form string")
    assert {r.root for r in spelling_variants.follow_forms(chain).collect()} == {"w40"}


def test_runs_match_all_lags(docs):
    got = {r.doc_id: r for r in periodic_runs.find_runs(docs).collect()}
    assert len(got) == len(TEXTS)
    found = 0
    for i, t in enumerate(TEXTS):
        if t and len(t) > 40_000:
            continue
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = sorted(plain_runs(words), key=lambda r: (r[0], r[2]))
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == " ".join(w for at, w in enumerate(words) if at not in gone)
        found += len(runs)
    assert found > 10
    assert [tuple(r) for r in got[6].runs] == [(0, 15_000, 3)] and got[6].collapsed == "ka lo mi"


def test_runs_in_few_words():
    import numpy as np

    rng = random.Random(4)
    for _ in range(500):
        words = rng.choices(range(rng.randint(1, 4)), k=rng.randint(1, 60))
        words += words[: rng.randint(1, 9)] * rng.randint(0, 6)
        whole = np.array(words)
        parts = periodic_runs.surviving_segments(whole, np.zeros(len(whole), dtype=np.int64))
        assert sorted((start + part[0], length, q) for part in parts for start, length, q in periodic_runs.segment_runs(whole[part])) == plain_runs(words)


def test_run_digests_name_the_run_with_most_periods(docs):
    got = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    for i, t in enumerate(TEXTS[7:], 7):
        runs = plain_runs((t or "").encode().split())
        most = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        assert (got[i].n_runs, got[i].start, got[i].length, got[i].period) == (len(runs), *most)
        assert got[i].exponent_milli == (1000 * most[1] // most[2] if runs else None)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in sorted(runs, key=lambda r: (r[0], r[2])))
        assert got[i].runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()


def test_measures_match_a_plain_count(docs):
    got = {r.doc_id: r for r in quality_rules.judge_texts(docs).collect()}
    assert len(got) == len(TEXTS)
    for i, t in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {at + k for at, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), sum((t or "").count(c) for c in "#*$%&|<>"))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_order_of_rules_follows_rejections_per_cost_and_changes_no_verdict(spark):
    def slow(text):
        return sum(range(20_000)) < 0 or b"q" in text.data

    rules = [quality_rules.Rule("never", lambda t: False), quality_rules.Rule("slow", slow), quality_rules.Rule("quick", lambda t: b"q" in t.data)]
    texts = spark.createDataFrame([(i, "q" if i % 2 else "r") for i in range(4_000)], "doc_id int, text string")
    assert [r.name for r in quality_rules.rank_rules(texts, rules)] == ["quick", "slow", "never"]
    for order in (rules, rules[::-1]):
        assert {r.doc_id for r in quality_rules.judge_texts(texts, order, base=()).where("kept").collect()} == set(range(0, 4_000, 2))


def test_clean_prose_is_kept_and_junk_is_not(spark):
    prose = [" ".join(random.Random(i).choices([a + b for a in SYLLABLES for b in SYLLABLES], k=80)) + "." for i in range(3)]
    junk = ["|| ## " * 60, "BUY " + " ".join(w.upper() for w in prose[0].split()), prose[0].replace(" ", "$$$ "), "same line here\n" * 30]
    got = quality_rules.judge_texts(spark.createDataFrame(list(enumerate(prose + junk)), "doc_id int, text string"))
    assert [r.kept for r in got.orderBy("doc_id").collect()] == [True] * 3 + [False] * 4


def test_empty_tables(nothing):
    for result in (spelling_variants.spelling_variants(nothing), periodic_runs.run_digests(nothing), quality_rules.judge_texts(nothing)):
        assert result.isEmpty()
