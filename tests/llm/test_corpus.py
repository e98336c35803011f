"""Corpus operators against brute force, exact round trips and held-out accuracy, on texts made up here."""

import hashlib
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cabspark.llm import (
    decontaminate,
    exact_dedup,
    language,
    line_dedup,
    mixture,
    perplexity,
    pii,
    simhash,
    token_files,
    toxicity,
)
from cabspark.llm.components import components
from cabspark.session import work_root

SCHEMA = "doc_id long, text string, lang string, source string"
WORDS = [a + b for a in "ka lo mi tu re san vel dor".split() for b in "ben fi gor hal jin pax".split()]


def prose(rng: random.Random, words: int = 60) -> str:
    """Made-up sentences of eight words."""
    picked = [rng.choice(WORDS) for _ in range(words)]
    return ". ".join(" ".join(picked[i : i + 8]) for i in range(0, words, 8)) + "."


def odd_rows() -> list[tuple]:
    """Nulls in any column, empty and blank texts, repeated rows and one very long text."""
    rng = random.Random(5)
    long = prose(rng, 20_000)
    return [
        (None, "no id here", "xx", "s"),
        (1, None, None, None),
        (2, "", "xx", None),
        (3, " \t\n ", None, "s"),
        (4, "same row", "xx", "s"),
        (4, "same row", "xx", "s"),
        (5, "same row", "yy", "s"),
        (6, long, "xx", "s"),
        (7, "!!! 123 ...", "yy", "t"),
    ]


def table(spark, rows):
    """Documents with extra columns whose names operators might use themselves."""
    clashing = ("fp", "path", "n", "id", "key", "best", "words", "score", "d", "epoch")
    return spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("x") for c in clashing})


@pytest.fixture(scope="module")
def odd_docs(spark):
    return table(spark, odd_rows()).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return table(spark, []).cache()


def test_toxicity_learns_sentences_from_documents(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(300):
        text = prose(rng)
        if i % 3 == 0:  # made-up insults
            text += f" You {rng.choice(['grobnak', 'zulfert'])} person."
        rows.append((i, text, "xx", "s"))
        labels.append((i, int(i % 3 == 0)))
    docs, labels = table(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit(docs.where("doc_id < 200"), labels)
    scored = docs.where("doc_id >= 200").select("doc_id", "text", toxicity.scorer(spark, model)("text").alias("s")).collect()
    assert all((r.s.score >= 0.5) == (r.doc_id % 3 == 0) for r in scored)
    for r in scored:
        assert [r.text[x.start : x.end].strip()[:3] for x in r.s.sentences] == ["You"] * (r.doc_id % 3 == 0)
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id % 3 for r in kept.collect()} == {1, 2}


def test_toxicity_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (2, None), (4, 0), (6, 1), (None, 1)], "doc_id long, toxic int")
    assert toxicity.without_toxic(odd_docs, labels.where("false")).count() == len(odd_rows())
    score = toxicity.scorer(spark, toxicity.fit(odd_docs, labels))
    got = odd_docs.select("doc_id", score("text")["score"].alias("s")).collect()
    assert len(got) == len(odd_rows()) and all(0 <= r.s <= 1 for r in got)
    assert {r.s for r in got if r.doc_id in (1, 2)} == {0}
    assert toxicity.without_toxic(no_docs, labels).count() == 0


TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_files_round_trip(spark, scratch):
    from tokenizers import Tokenizer

    rng = random.Random(2)
    parts = "ab Don't I'LL é́ Σς İ <|endoftext|> <|x 12 3, ... 한국   \x1c \x0b \n ß!? 🎉".split(" ")
    rows = [(i, "".join(rng.choice([*parts, " ", "x"]) for _ in range(rng.randint(0, 80))), None, None) for i in range(400)]
    rows += odd_rows()[1:6] + odd_rows()[7:]
    docs = table(spark, rows)
    got = token_files.token_index(docs, scratch, TOKENIZER).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    ordered = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or ""))
    for r, (doc_id, text, *_) in zip(got, ordered, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_token_files_give_any_token():
    rng = np.random.default_rng(3)
    ids = np.where(rng.random(5000) < 0.5, rng.integers(0, 200, 5000), rng.integers(0, 2**32, 5000)).astype(np.uint32)
    file = token_files.TokenFile(token_files.pack([7, None], [ids[:1234], ids[1234:]]))
    assert [file.token(i) for i in range(len(ids))] == ids.tolist()
    for a, b in ((0, 5000), (511, 513), (512, 512), (1000, 4096), (4999, 5000)):
        assert file.tokens(a, b).tolist() == ids[a:b].tolist()
    with pytest.raises(IndexError):
        file.token(5000)


def test_token_files_of_odd_tables(spark, odd_docs, no_docs, scratch):
    got = token_files.token_index(odd_docs, scratch, TOKENIZER).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, 1, 2, 3, 4, 4, 5, 6, 7]
    assert token_files.token_index(no_docs, scratch, TOKENIZER).count() == 0


def smith_waterman(a: list[str], b: list[str]) -> int:
    rows, best = [[0] * (len(b) + 1)], 0
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(max(0, rows[-1][j] + (1 if x == y else -1), rows[-1][j + 1] - 1, row[-1] - 1))
        rows.append(row)
        best = max(best, *row)
    return best


def test_alignment_matches_the_full_table():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.choice("abcde") for _ in range(rng.randint(1, 25))] for _ in range(2))
        score, start, end = decontaminate.align(a, b)
        assert score == smith_waterman(a, b) == smith_waterman(a[start:end], b)


def test_benchmark_passages_are_found(spark, odd_docs, no_docs):
    rng = random.Random(6)
    items = [(i, prose(rng, rng.randint(14, 40))) for i in range(20)] + [(20, None), (None, "x y z q"), (21, ""), (22, "two words")]
    rows, planted = [], set()
    for i in range(200):
        text = prose(rng, 120)
        if i % 10 < 2:
            passage = items[i % 20][1].split()
            if i % 10:
                for at in range(3, len(passage), 9):  # edited copies
                    passage[at] = rng.choice(["changed", "edited words", ""])
            text += " " + " ".join(passage) + " " + prose(rng, 50)
            planted.add((i, i % 20))
        rows.append((i, text, None, None))
    docs, benchmark = table(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, benchmark).collect()} == planted
    clean = decontaminate.without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == set(range(200)) - {d for d, _ in planted}
    assert decontaminate.contaminated(docs, benchmark.where("false")).count() == 0
    assert decontaminate.contaminated(no_docs, benchmark).count() == 0
    found = decontaminate.contaminated(odd_docs, spark.createDataFrame([(1, "Same row")], "item_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == [4, 5]


@pytest.mark.parametrize("length", [16, 30, 59])
def test_edited_copies_are_found_beside_unedited_ones(spark, length):
    rng = random.Random(length)
    item = [f"word{i}" for i in range(length)]
    edited = [w if i % 5 != 4 else "changed" for i, w in enumerate(item)]
    rows = [(i, " ".join([prose(rng), *copy, prose(rng)]), None, None) for i, copy in enumerate([item, edited])]
    found = decontaminate.contaminated(table(spark, rows), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == {0, 1}


def share_by_hand(tree: dict, weights: dict, room: dict, given: float, path: tuple = ()) -> dict:
    """Fill siblings by weight, again and again, until the tokens or the room are used up."""
    if not tree:
        return {path: given}
    size = {k: sum(v for p, v in room.items() if p[: len(path) + 1] == (*path, k)) for k in tree}
    got, open_ = dict.fromkeys(tree, 0.0), set(tree)
    while given > 1e-9 and open_:
        unit = min(given / sum(weights[k] for k in open_), *((size[k] - got[k]) / weights[k] for k in open_))
        for k in open_:
            got[k] += unit * weights[k]
            given -= unit * weights[k]
        open_ = {k for k in open_ if size[k] - got[k] > 1e-9}
    return {p: v for k in tree for p, v in share_by_hand(tree[k], weights, room, got[k], (*path, k)).items()}


def test_budget_goes_to_siblings_before_ancestors(spark):
    tree = {"a": {"x": {"1": {}, "2": {}}, "y": {"1": {}}}, "b": {"x": {"3": {}}, "z": {"1": {}, "2": {}, "3": {}}}}
    paths = [(d, k, s) for d in tree for k in tree[d] for s in tree[d][k]]
    named = {"a": 3.0, "b": 1.0, "x": 2.0, "y": 1.0, "z": 1.0, "1": 1.0, "2": 4.0, "3": 1.0}
    weights = {("*",) * d + (k,): w for d, ks in enumerate(("ab", "xyz", "123")) for k in ks for w in [named[k]]}
    rng = random.Random(7)
    for budget in (10, 500, 2000, 10_000):
        room = {p: float(rng.randint(1, 900)) for p in paths}
        leaves = spark.createDataFrame([(list(p), r) for p, r in room.items()], "path array<string>, room double")
        got = {tuple(r.path): r.given for r in mixture.share_out(leaves, float(budget), 3, weights).collect()}
        assert got == pytest.approx(share_by_hand(tree, named, room, min(budget, sum(room.values()))))


def test_mixture_takes_seeded_prefixes(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(mixture, "RANGE_ROWS", 20)
    rng = random.Random(8)
    rows = [(i, prose(rng, rng.randint(1, 30)), "en" if i % 4 else None, "big" if i % 3 else f"s{i % 5}") for i in range(900)]
    docs, path = table(spark, rows), mixture.document_path()
    plan = mixture.plan_mixture(docs, path, share=0.7)
    words = {r[0]: len(r[1].split()) for r in rows}
    chosen = mixture.draw(docs, path, plan).select("d.doc_id", "epoch", "path").collect()
    longest = max(words.values())
    for leaf in plan.collect():
        of = [r for r in chosen if r.path == leaf.path]
        taken = sum(words[r.doc_id] for r in of)
        assert leaf.given - 1 < taken < leaf.given + longest
        assert len({(r.doc_id, r.epoch) for r in of}) == len(of)
    assert sum(r.given for r in plan.collect()) == pytest.approx(0.7 * sum(words.values()))
    assert mixture.mixed(odd_docs).columns == odd_docs.columns
    assert mixture.mixed(odd_docs).where("doc_id = 6").count() >= 1
    assert mixture.mixed(no_docs).count() == 0


def test_language_on_held_out_texts(spark, odd_docs, no_docs):
    rng = random.Random(9)
    syllables = {"aa": "ka ti mo re", "bb": "xu zhö qi vy", "cc": "щи ло жа ке"}
    make = lambda k: " ".join("".join(rng.choices(syllables[k].split(), k=3)) for _ in range(20))
    rows = [(i, make(k), k, None) for i, k in enumerate(["aa", "bb", "cc"] * 60)]
    docs = table(spark, rows)
    predict = language.predictor(spark, language.fit(docs.where("doc_id < 120")))
    got = docs.where("doc_id >= 120").select("lang", predict("text").alias("p")).collect()
    assert all(r.p.lang_pred == r.lang and 0.5 < r.p.score <= 1 for r in got)
    got = {r.doc_id: r.p for r in odd_docs.select("doc_id", predict("text").alias("p")).collect()}
    assert {got[i].lang_pred for i in (1, 2, 3, 7)} == {"und"} and got[4].lang_pred in syllables
    nothing = language.predictor(spark, language.fit(no_docs))
    assert {r[0] for r in odd_docs.select(nothing("text")["lang_pred"]).collect()} == {"und"}
    assert odd_docs.select(language.predictor(spark, language.fit(odd_docs))("text")["score"]).count() == len(odd_rows())


def test_exact_duplicates_by_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(10)
    rows = [(i, rng.choice(["a b", "ab", " a\tb\n", "a b", "", None, "é", "abc "]), None, None) for i in range(300)]
    for docs, rows in ((table(spark, rows), rows), (odd_docs, odd_rows()), (no_docs, [])):
        groups: dict = {}
        for doc_id, text, *_ in rows:
            groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is not None, doc_id or 0))
        expected = []
        for bare, members in groups.items():
            _, known, keep = min(members)
            for _, k, d in members:
                mine, stay = (d if k else None), (keep if known else None)
                expected.append((mine, stay, len(members), mine == stay, hashlib.sha256(bare.encode()).hexdigest()))
        got = [tuple(r) for r in exact_dedup.duplicate_groups(docs.repartition(7)).collect()]
        assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("seed", [11, 21, 3])
def test_perplexity_separates_noise(spark, odd_docs, no_docs, seed):
    rng = random.Random(seed)
    noise = lambda: "".join(rng.choice("#%&qxz|{}~ ") for _ in range(300))
    rows = [(i, noise() if i % 10 == 0 else prose(rng), "xx" if i % 2 else None, None) for i in range(400)]
    docs, trusted = table(spark, rows), spark.range(300).where("id % 10 != 0").select(F.col("id").alias("doc_id"))
    got = perplexity.quality(docs, trusted).where("doc_id >= 300").collect()
    assert len(got) == 100 and not any(r.kept for r in got if r.doc_id % 10 == 0)
    assert sum(r.kept for r in got if r.doc_id % 10) >= 85
    judged = {r.doc_id: r for r in perplexity.quality(odd_docs, trusted).collect()}
    assert [judged[i].perplexity for i in (1, 2)] == [None, None] and not judged[1].kept
    assert {r.kept for r in perplexity.quality(odd_docs, trusted.where("false")).where("doc_id > 2").collect()} == {True}
    assert perplexity.quality(no_docs, trusted).count() == 0


def test_estimates_sum_to_one(spark):
    rng = random.Random(12)
    texts = [" ".join(rng.choice(WORDS[: rng.randint(1, 20)]) for _ in range(30)) for _ in range(60)]
    model, unknown = perplexity.estimates(perplexity.count_runs(table(spark, [(i, t, None, None) for i, t in enumerate(texts)])))
    known = {r.key % 2**64: r for r in model.collect()}
    gain = lambda key: known[key].gain if key in known else 0
    words = [xxh64_intdigest(w) for w in WORDS[:20]]
    for before in [int(perplexity.START), *words]:
        pair = lambda w, before=before: int(perplexity.mixed(np.array([before], np.uint64), np.array([w], np.uint64))[0])
        p = [np.exp(unknown + gain(w) + known[before].bow + gain(pair(w))) for w in [*words, int(perplexity.END)]]
        assert sum(p) + np.exp(unknown + known[before].bow) == pytest.approx(1) and min(p) > 0


def test_perplexity_tells_word_order_in_any_script(spark):
    rng = random.Random(17)
    letters = "ㄱㄴㄷㄹㅁㅂㅅㅇ"
    chain = ["".join(rng.choices(letters, k=4)) for _ in range(40)]  # made-up words, each followed by the next
    rows = []
    for i in range(200):
        at = rng.randrange(40)
        words = [chain[(at + k) % 40] for k in range(40)]
        if i % 10 == 0:
            rng.shuffle(words)
        rows.append((i, " ".join(words), "xx", None))
    trusted = spark.range(150).where("id % 10 != 0").select(F.col("id").alias("doc_id"))
    got = {r.doc_id: r.perplexity for r in perplexity.quality(table(spark, rows), trusted).collect()}
    assert min(p for i, p in got.items() if i % 10 == 0) > 2 * max(p for i, p in got.items() if i % 10)


def test_perplexity_in_parts_frees_disk(spark, monkeypatch):
    rng = random.Random(29)
    docs = table(spark, [(i if i % 9 else None, prose(rng), "xx", None) for i in range(60)])
    trusted = docs.where("doc_id < 40").select("doc_id")
    judged = lambda: sorted((r.doc_id or -1, r.perplexity) for r in perplexity.quality(docs, trusted).collect())
    corpus = os.path.join(work_root(spark).removeprefix("file:"), "corpus")
    at_once = judged()
    before = set(os.listdir(corpus))
    monkeypatch.setattr(perplexity, "PART_BYTES", 1)
    monkeypatch.setattr(perplexity, "PARTS", 3)
    in_parts = judged()
    assert [i for i, _ in in_parts] == [i for i, _ in at_once]
    assert [p for _, p in in_parts] == pytest.approx([p for _, p in at_once], rel=1e-5)
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(corpus)) - before}
    assert left == {"trusted", "word-counts", "word-endings", "perplexities", "thresholds"}


def test_similar_lines_by_brute_force(spark):
    rng = random.Random(13)
    lines = [" ".join(rng.choice(WORDS[:12]) for _ in range(rng.randint(0, 14))) for _ in range(120)]
    lines += [" ".join([*line.split(), "extra"]) for line in lines[:60]] + ["", "  ", " \t", "The hot line"] * 10
    rng.shuffle(lines)
    rows = [(i, "\n".join(lines[i * 5 : i * 5 + 5]), None, None) for i in range(len(lines) // 5)]
    flat = [((i, n), frozenset(x.lower().split())) for i, t, *_ in rows for n, x in enumerate(t.split("\n"))]
    alike = lambda a, b: bool(a) and 5 * len(a & b) >= 4 * len(a | b)
    gone = {q for (_, a), (q, b) in combinations(flat, 2) if alike(a, b)}
    sets = {s for _, s in flat if s}
    links = {p: sum(s != t and alike(s, t) for t in sets) for p, s in flat}
    docs = table(spark, rows)
    got = line_dedup.similar_lines(docs).collect()
    assert {(r.doc_id, r.line_no) for r in got if not r.kept} == gone
    assert {(r.doc_id, r.line_no): r.n_links for r in got} == links
    clean = line_dedup.without_repeated_lines(docs)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts == {i: "\n".join(x for n, x in enumerate(t.split("\n")) if (i, n) not in gone) for i, t, *_ in rows}


def test_similar_lines_of_documents_that_share_an_id(spark):
    rng = random.Random(23)
    lines = [" ".join(rng.sample(WORDS, 9)) for _ in range(40)]
    # Every line comes back with one word more, in another document of the same id.
    rows = [(i, line, None, None) for i, line in enumerate(lines)] + [(i, f"{line} extra", None, None) for i, line in enumerate(lines)]
    got = line_dedup.similar_lines(table(spark, rows)).collect()
    assert [r.n_links for r in got] == [1] * 80


def test_words_of_similar_lines_do_not_stay_on_disk(spark):
    corpus = os.path.join(work_root(spark).removeprefix("file:"), "corpus")
    before = set(os.listdir(corpus)) if os.path.isdir(corpus) else set()
    line_dedup.similar_lines(table(spark, [(i, f"one two three four five six {i % 5}", None, None) for i in range(50)]))
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(corpus)) - before}
    assert left == {"lines", "line-sets", "line-links"}


def test_similar_lines_make_no_row_for_each_pair(spark):
    corpus = os.path.join(work_root(spark).removeprefix("file:"), "corpus")
    before = set(os.listdir(corpus)) if os.path.isdir(corpus) else set()
    lines = [(i, f"one two three four five six seven eight nine {i}", None, None) for i in range(60)]
    got = line_dedup.similar_lines(table(spark, lines)).collect()
    assert {r.doc_id: (r.n_links, r.kept) for r in got} == {i: (59, i == 0) for i in range(60)}
    links = [f"{corpus}/{name}" for name in set(os.listdir(corpus)) - before if name.startswith("line-links")]
    assert spark.read.parquet(*links).count() <= 60 * line_dedup.PARTS  # of 1770 pairs


def test_similar_lines_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK", 7)
    test_similar_lines_by_brute_force(spark)
    test_similar_lines_make_no_row_for_each_pair(spark)


def test_lines_of_odd_tables(odd_docs, no_docs):
    got = {(r.doc_id, r.line_no): r.kept for r in line_dedup.similar_lines(odd_docs).collect()}
    assert got[4, 0] and not got[5, 0] and got[3, 1] and got[2, 0] and (1, 0) not in got
    assert line_dedup.without_repeated_lines(odd_docs).count() == len(odd_rows())
    assert line_dedup.similar_lines(no_docs).count() == 0


# Contact data below is made up for these tests.
def plain_by_patterns(text: str) -> list[tuple[str, int, int]]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    out = []
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (16 <= len(digits) <= 19 and pii.luhn(digits)):
                continue
            if kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            out.append((kind, *m.span()))
    return out


def test_plain_personal_data_equals_the_patterns():
    rng = random.Random(14)
    for _ in range(20_000):
        text = "".join(rng.choice("ab_@@..-+ 0012 59()é") for _ in range(40))
        assert pii.find(text) == plain_by_patterns(text)
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")
    assert [k for k, *_ in pii.find("card 4111 1111-1111 1111, +1 (017) 555-7713, 10.0.0.255")] == ["ip", "card", "phone"]


@pytest.mark.parametrize(
    ("kind", "shown"),
    [
        ("email", "jane.roe (at) example [dot] org"),
        ("email", "jane at example dot org"),
        ("email", "jаne@exаmple.org"),
        ("ip", "１０.0.0.7"),
        ("card", "٤111 1111 1111 1111"),
        ("phone", "plus one five five five 0 1 2 3 4 5 6"),
    ],
)
def test_disguised_personal_data_is_mapped_back(kind, shown):
    text = f"Écrire à: {shown}, vite"
    found = pii.find_disguised(text, pii.find(text))
    assert (kind, text.index(shown), text.index(shown) + len(shown)) in found


@pytest.mark.parametrize(
    ("kind", "shown"),
    [
        ("email", "jane at example.org"),
        ("email", "jane at example dot org"),
        ("email", "jane (at) example.org"),
        ("email", "jane@example [.] org"),
        ("phone", "plus 49 30 1234567"),
        ("card", "4111 1111 1111 111 one"),
        ("ip", "10.0.0.seven"),
    ],
)
def test_one_disguise_in_an_otherwise_plain_text_is_found(kind, shown):
    text = f"Write: {shown}, please"
    found = pii.find_disguised(text, pii.find(text))
    assert (kind, text.index(shown), text.index(shown) + len(shown)) in found


@pytest.mark.parametrize(
    ("kind", "shown", "tail"),
    [
        ("email", "jаne@example.org", "ne@example.org"),  # the first a is Cyrillic
        ("email", "john dot smith@example.com", "smith@example.com"),
        ("phone", "+49 30 123456 seven", "+49 30 123456"),
    ],
)
def test_whole_disguised_find_stands_beside_its_plain_part(kind, shown, tail):
    text = f"a@example.net, {shown}, b@example.net"
    plain = pii.find(text)
    assert (kind, text.index(tail), text.index(tail) + len(tail)) in plain
    assert pii.find_disguised(text, plain) == [(kind, text.index(shown), text.index(shown) + len(shown))]


@pytest.mark.parametrize(
    "prose",
    [
        "Photos are available at example.com.",
        "Contact us at example.com or write to us at example.org.",
        "Note: photos at example.com are free",
        "Look at the dot matrix, then at the dot in the middle",
        "The ratio is 3 plus 12345678 more",
        "That is one plus 20 000 000 euros, plus 30 000 000 later",
        "Meet at ten, plus one two days after",
    ],
)
def test_ordinary_words_are_no_disguise(prose):
    assert pii.find_disguised(prose, pii.find(prose)) == []


def test_phrases_are_tried_only_where_they_can_begin():
    # Made-up text: all parts of disguises in any order, with letters that ignoring case may confuse.
    parts = [*"([{<>}])@.a-_1", " ", "\n", "\u00a0", "at", "Dot", "PLUS", "pluſ", "one", "TWO", "ſix", "fıve", "nİne", "İ", "joe", "com", "write: joe at ex.org"]
    rng = random.Random(11)
    for _ in range(3000):
        text = rng.choice(["", " "]).join(rng.choices(parts, k=rng.randint(0, 25)))
        assert [(m.span(), m.lastgroup) for m in pii.phrases(text)] == [(m.span(), m.lastgroup) for m in pii.PHRASE.finditer(text)]


def test_positions_pass_over_invisible_characters():
    text = "漢\u200bjoe\u200b (at) ex.org"  # made up
    clear, begins, ends = pii.undisguise(text)
    assert clear == "漢joe@ex.org"
    assert list(begins) == [0, 2, 3, 4, 6, *range(12, 18)] and list(ends) == [1, 3, 4, 5, 12, *range(13, 19)]


def test_personal_data_of_odd_tables(odd_docs, no_docs):
    got = pii.find_personal_data(odd_docs).collect()
    assert len(got) == len(odd_rows()) and {r.spans for r in got} == {""}
    assert pii.find_personal_data(no_docs).count() == 0
    assert pii.find_disguised("ſix and fıve", []) == []
    assert pii.find_disguised("one man sat at the dot, two by two", []) == []


def fingerprint_by_hand(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    texts = [None, "", " \n", "One", "one TWO", "a b c", "a b c a b c", "É é x y z", "x " * 50, prose(random.Random(15), 3000)]
    assert [simhash.fingerprint(t) % 2**64 for t in texts] == [fingerprint_by_hand(t) for t in texts]


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_links_connect_what_brute_force_connects(spark, radius):
    rng = random.Random(16)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for _ in range(4):  # chains and dense groups around them
        prints |= {p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for p in rng.sample(sorted(prints), 40)}
    prints |= {p ^ 7 for p in list(prints)[:20]} | {0, 7}
    rows = [(i, p - 2**64 if p >= 2**63 else p) for i, p in enumerate(sorted(prints))]
    root = dict.fromkeys(range(len(rows)))
    root = {i: i for i in root}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for (i, p), (j, q) in combinations(rows, 2):
        if ((p ^ q) % 2**64).bit_count() <= radius:
            a, b = sorted((find(i), find(j)))
            root[b] = a
    links = simhash.links(spark.createDataFrame(rows, "id long, fp long"), radius)
    got = {r.id: r.component_id for r in components(links).collect()}
    assert {i: got.get(i, i) for i in root} == {i: find(i) for i in root}


def test_variants_of_a_fingerprint_travel_together(spark):
    plan = simhash.links(spark.createDataFrame([(0, 0), (1, 7), (2, -1)], "id long, fp long"))
    text = plan._jdf.queryExecution().toString()
    assert "hashpartitioning((variant#" in text and str(simhash.EVERY_OTHER_BIT) in text
    # All variants of 0 without a block's bits are equal in every block; they link it to no copy of itself.
    assert [sorted(r) for r in plan.collect()] == [[0, 1]]


def test_documents_without_ids_are_filtered_like_others(spark):
    rng = random.Random(19)
    copied, item, alone = prose(rng), prose(rng), prose(rng)
    rows = [(None, copied), (None, copied), (None, alone), (None, alone), (5, copied), (None, f"{prose(rng)} {item}"), (None, None)]
    docs = table(spark, [(i, t, None, None) for i, t in rows])
    kept = simhash.one_of_each_group(docs.where("text IS NULL OR text != ''")).collect()
    assert sorted((str(r.doc_id), r.text or "") for r in kept) == sorted([("5", copied), ("None", alone), ("None", rows[5][1]), ("None", "")])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    clean = decontaminate.without_benchmark(docs, benchmark).collect()
    assert len(clean) == len(rows) - 1 and not any(r.text and item in r.text for r in clean)


def test_near_duplicates_of_odd_tables(odd_docs, no_docs):
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(odd_docs).collect()}
    assert got[1] == got[2] == got[3] == 1 and got[4] == got[5] == 4 and got[6] == 6
    kept = simhash.one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [1, 4, 4, 6, 7]
    assert simhash.near_duplicates(no_docs).count() == 0


def test_token_index_joins_no_documents(spark, scratch):
    docs = table(spark, [(i, "some words", None, None) for i in range(20)])
    plan = token_files.token_index(docs, scratch, TOKENIZER)._jdf.queryExecution().toString()
    assert "Join" not in plan
