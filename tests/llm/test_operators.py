"""Corpus operators against brute-force versions, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from atheneum.llm import (
    language,
    licences,
    matrices,
    mixing,
    neardup,
    neighbours,
    packing,
    quality,
    quotes,
    suffix_tree,
    tokens,
    words,
)

WORD = r"[^\x20\x09-\x0D]+"
needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def made_up_texts() -> list[str | None]:
    """Invented prose with copies, near copies, odd white space and empty texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé漢", k=rng.randint(1, 6))) for _ in range(400)]
    texts: list[str | None] = [None, "", " \n\t", "one", "One  TWO three", "one two\nthree", "x" * 200_000]
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.randint(3, 300))
        texts.append(" ".join(base))
        for changes in (0, 1, 3, 8):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append("\n".join(" ".join(copy[k : k + 9]) for k in range(0, len(copy), 9)))
    texts.append("same line here\n" * 30 + "# end & <b>")
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, f"s{k % 3}" if k % 7 else None, "a") for k, text in enumerate(made_up_texts())]
    # a column that clashes with a result's name
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words string").repartition(3).cache()


def lowered(text: str | None) -> list[str]:
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_near_duplicates_equal_all_pairs(docs):
    texts = dict(docs.select("doc_id", "text").collect())
    sets = {}
    for key, text in texts.items():
        found = lowered(text)
        sets[key] = {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    group = {key: key for key in texts}
    for a in texts:
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    rows = neardup.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        k: (len(sets[k]), group[k], group[k] == k) for k in texts
    }


def test_near_duplicates_of_an_empty_table(docs):
    assert neardup.near_duplicate_groups(docs.limit(0)).collect() == []


def test_quality_counts_equal_plain_python(docs):
    for row in quality.quality_flags(docs).collect():
        text = row.text or ""
        found = re.findall(WORD, text)
        windows = Counter(tuple(found[k : k + 3]) for k in range(len(found) - 2))
        inside = {k + j for k in range(len(found) - 2) if windows[tuple(found[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
        )
        assert not (row.kept and row.base_failed)


def test_language_uses_markup_and_host_where_text_says_little(spark):
    # invented sentences in two languages
    rows = [("en", f"the house and the garden number {k} with the old tree") for k in range(30)]
    rows += [("de", f"das haus und der garten nummer {k} mit dem alten baum") for k in range(30)]
    model = language.fit_text_model(spark.createDataFrame(rows, "lang string, text string"))
    pages = [("das haus und der baum", "de", "a.example"), ("garten und haus", "de", "a.example"), ("nummer", "de", "a.example")]
    pages += [("the old tree and house", "en", "b.example"), (None, "en", "b.example"), ("12 34", None, None)]
    table = spark.createDataFrame(pages, "text string, tag string, host string")
    found = language.identify_languages(table, model, declared="tag", host="host").collect()
    assert {r.text: r.language for r in found} == {
        "das haus und der baum": "de", "garten und haus": "de", "nummer": "de", "the old tree and house": "en", None: None, "12 34": None,
    }
    assert [r.language_kept for r in found if r.language is None] == [False, False]


def test_text_in_no_labelled_language_is_rejected(spark):
    # invented prose in two languages, and made-up strings and sentences in none of them
    rng = random.Random(4)
    spoken = {
        "en": "the old house and garden were sold when winter came because nobody wanted to live there with that noise".split(),
        "de": "das alte haus und der garten wurden verkauft als winter kam weil niemand dort mit diesem krach leben wollte".split(),
    }
    clean = [(name, " ".join(rng.choices(known, k=30))) for name, known in spoken.items() for _ in range(60)]
    letters = ["abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрст", "的一是不了人我在有他"]
    foreign = [" ".join("".join(rng.choices(a, k=6)) for _ in range(30)) for a in letters]
    foreign.append("hallitus on päättänyt korottaa asuntojen veroja ja monet ihmiset eivät ole tyytyväisiä")
    model = language.fit_text_model(spark.createDataFrame(clean[::2], "lang string, text string"))
    for tag in (None, "en"):
        rows = [*clean[1::2], *((tag, text) for text in foreign)]
        table = spark.createDataFrame(rows, "lang string, text string")
        found = {r.text: (r.language, r.language_kept) for r in language.identify_languages(table, model, declared="lang").collect()}
        assert found == {text: (name, True) for name, text in clean[1::2]} | {text: (None, False) for text in foreign}


@pytest.mark.parametrize("pack", [packing.best_two_fit, matrices.best_fit_decreasing])
def test_packers_hold_every_piece_once(pack):
    rng = np.random.default_rng(5)
    for n in (0, 1, 7, 500):
        lengths = rng.integers(1, 101, n)
        bins = pack(lengths, 100)
        assert sorted(x for b in bins for x in b) == list(range(n))
        assert all(lengths[b].sum() <= 100 for b in bins)
        assert len(bins) <= np.ceil(lengths.sum() / 100) * 1.15 + 1


@needs_vocabulary
def test_token_ids_equal_the_reference_tokenizer():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    blanks = " " * 11_000
    long_runs = [f"a{blanks}b", f"{blanks}<|endoftext|>{blanks}", f"a{blanks}\n1\n{blanks}", "\u3000" * 11_000 + "?!"]
    for text in [*made_up_texts(), "It's  <|endoftext|> 12\n\n é漢", *long_runs]:
        expected = plain.encode(text or "", add_special_tokens=False).ids
        assert tokens.token_ids(text, folder).tolist() == [*expected, 0]


@needs_vocabulary
def test_blanks_without_end_are_tokens():
    assert len(tokens.token_ids("\n" * 2_000_000 + "a", os.environ["TOKENIZER_DIR"])) > 2


@needs_vocabulary
def test_matrix_rows_give_back_all_tokens(docs):
    folder, found = os.environ["TOKENIZER_DIR"], {}
    for row in matrices.token_matrix(tokens.token_pieces(docs, 64), 64, 2).collect():
        ids, place, begin = np.frombuffer(row.ids, "<u4"), np.frombuffer(row.positions, "<u4"), 0
        for doc, piece, end in zip(row.doc_ids, row.pieces, row.segment_ends, strict=True):
            assert place[begin:end].tolist() == list(range(end - begin))
            found[doc, piece] = ids[begin:end]
            begin = end
        assert begin == row.n_tokens and len(ids) == 64
    for doc, text in docs.select("doc_id", "text").collect():
        parts = [found[key] for key in sorted(k for k in found if k[0] == doc)]
        assert np.array_equal(np.concatenate(parts), tokens.token_ids(text, folder))


@needs_vocabulary
def test_packed_pieces_fill_sequences_without_gaps(docs):
    pieces = tokens.token_pieces(docs, 64).drop("ids")
    for rows in packing.pack_sequences(pieces, 64).toPandas().sort_values("offset").groupby("sequence_id"):
        ends = rows[1].length.cumsum()
        assert (rows[1].offset == ends - rows[1].length).all() and ends.max() <= 64


def test_mix_meets_targets_and_repeats(docs):
    sized = words.word_counts(docs, column="size", keep_text=False)
    mixed = mixing.balanced_copies(sized)
    rows = mixed.collect()
    assert len(rows) == docs.count() and max(r.copies for r in rows) <= 3
    total = sum(r.size for r in rows)
    weights = dict(zip(["s0", "s1", "s2", None], [5, 2, 1, 5], strict=True))
    for source, weight in weights.items():
        mine = [r for r in rows if r.source == source]
        assert mine[0].target <= 3 * sum(r.size for r in mine) + 1e-6
        assert abs(sum(r.copies * r.size for r in mine) - mine[0].target) <= 25
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(total)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, rows))


def test_suffix_tree_base_and_gain(spark):
    # a made-up sentence that repeats, so what follows each word is known
    rows = [(k, "a b c d e f g h " * 20) for k in range(40)] + [(98, None), (99, "q r")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    tree = suffix_tree.fit(table.where("doc_id < 40").select("text"))
    found = {r.doc_id: r for r in suffix_tree.score(table, tree).collect()}
    assert (tree.tokens, tree.distinct) == (40 * 161, 9)
    assert found[0].score > found[0].base_score / 3
    assert (found[98].n_tokens, found[98].n_known, found[99].n_tokens, found[99].n_known) == (1, 1, 3, 1)
    expected = 2 * np.log10(1 / (tree.tokens + 10)) + np.log10(41 / (tree.tokens + 10))
    assert found[99].base_score == pytest.approx(expected)


def plain_tree_scores(training: list[str], texts: list[str], depth: int) -> list[float]:
    """Log10 probabilities by the definition of the tree, from lists of words."""
    runs = Counter()
    for text in training:
        found = [*lowered(text), None]
        runs.update(tuple(found[k : k + size]) for size in range(1, depth + 2) for k in range(len(found) - size + 1))
    total = sum(n for run, n in runs.items() if len(run) == 1)
    distinct = sum(len(run) == 1 for run in runs)
    after = defaultdict(dict)
    for run, n in runs.items():
        if len(run) > 1 and n >= suffix_tree.MIN_COUNT:
            after[run[:-1]][run[-1]] = n

    def share(context: tuple, word: str | None) -> float:
        return runs[(*context, word)] / (runs[context] if context else total)

    states = set()
    for context, follows in after.items():
        here, before = (np.array([share(c, word) for word in follows]) for c in (context, context[1:]))
        rest, rest_before = max(1e-9, 1 - here.sum()), max(1e-9, 1 - before.sum())
        gain = runs[context] * ((here * np.log(here / before)).sum() + rest * np.log(rest / rest_before))
        if gain / len(follows) >= suffix_tree.MIN_GAIN:
            states.add(context)

    def chance(context: tuple, word: str | None) -> float:
        if not context:
            return (runs[(word,)] + 1) / (total + distinct + 1)
        below = chance(context[1:], word)
        if context not in states:
            return below
        own = {w: (n - suffix_tree.DISCOUNT) / runs[context] for w, n in after[context].items()}
        return own.get(word, 0) + (1 - sum(own.values())) * below

    assert max(map(len, states)) == depth
    ended = [[*lowered(text), None] for text in texts]
    return [sum(np.log10(chance(tuple(x[max(0, k - depth) : k]), x[k])) for k in range(len(x))) for x in ended]


@pytest.mark.parametrize("share", [1e-6, 1e-2, 2.0])
def test_suffix_tree_equals_plain_tree(spark, monkeypatch, share):
    # tasks hold all runs, the most frequent ones, or none
    monkeypatch.setattr(suffix_tree, "RUN_SHARE", share)
    rng = random.Random(5)
    # made-up phrases whose last word follows from five words before it, not from four
    phrases = ["left a b c d east", "right a b c d west", "p q r", "Q r s"]
    texts = [" ".join(rng.choice([*phrases, *"uvwxyz"]) for _ in range(rng.randint(0, 40))) for _ in range(60)]
    table = spark.createDataFrame(list(enumerate([*texts, "left a b c d west", "new b c new"])), "doc_id long, text string")
    tree = suffix_tree.fit(table.where("doc_id < 50").select("text"))
    found = [r.score for r in suffix_tree.score(table, tree).orderBy("doc_id").collect()]
    expected = plain_tree_scores(texts[:50], [*texts, "left a b c d west", "new b c new"], 5)
    assert found == pytest.approx(expected)


def test_every_run_of_words_is_sent_once():
    # made-up texts in which every run of words is frequent
    rng = np.random.default_rng(3)
    rank = rng.integers(0, 40, 4000)
    rank[rank == 39] = -1
    word, row = rank.astype(np.uint64) + np.uint64(100), np.repeat(np.arange(40), 100)
    pair, found = suffix_tree._stretches(word, row, rank, 6)
    sent, bins = Counter(), defaultdict(set)
    start = found.pairs()
    for k, at in enumerate(start.tolist()):
        for first in range(at - found.left[k], at + 1):
            for last in range(at + 1, min(at + 1 + found.right[k], first + 5) + 1):
                run = tuple(word[found.words[first : last + 1]].tolist())
                sent[run] += found.n[k]
                bins[run].add(pair[k])
    expected = Counter()
    for k in range(4000):
        for end in range(k + 2, min(k + 6, 4000) + 1):
            if row[k] == row[end - 1] and rank[k:end].min() >= 0:
                expected[tuple(word[k:end].tolist())] += 1
    assert sent == expected and all(len(x) == 1 for x in bins.values())
    # fewer words than one row for each run would take
    assert len(found.words) < 5 * len(word)


def test_suffix_tree_of_words_that_tasks_do_not_hold(spark, monkeypatch):
    # made-up phrases whose last word follows from five words before it
    rng = random.Random(6)
    texts = [(" ".join(rng.choice(["left a b c d east", "right a b c d west", "f", "g"]) for _ in range(30)),) for _ in range(40)]
    table = spark.createDataFrame(texts, "text string")
    expected = plain_tree_scores([t for t, in texts], [t for t, in texts[:5]], 5)
    for share in (0.1, 2.0):
        monkeypatch.setattr(suffix_tree, "WORD_SHARE", share)
        found = suffix_tree.score(spark.createDataFrame(texts[:5], "text string"), suffix_tree.fit(table))
        assert sorted(r.score for r in found.collect()) == pytest.approx(sorted(expected))


def test_suffix_tree_keeps_rare_phrases_of_large_corpora(spark):
    # a made-up phrase in 16 texts among twenty million other words
    phrase = spark.range(16).selectExpr("'one two three four' as text")
    tree = suffix_tree.fit(phrase.union(spark.range(40).selectExpr("repeat('x ', 500000)")))
    found = suffix_tree.score(phrase.limit(1), tree).first()
    assert found.score > found.base_score + 12


def test_licence_notices(spark):
    rows = [
        (0, "Released under the MIT License."), (1, "some MIT license, and the mit  License"), (2, None),
        (3, "Licensed under CC BY-NC 4.0."), (4, "the GNU General Public License"), (5, "by the license of apache"),
    ]
    found = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[k].labels for k in range(6)] == ["mit", "mit", "", "cc-by-nc", "gpl", ""]
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (2, 1, 5, "mit")
    assert (found[2].n_words, found[2].first_word, found[2].score) == (0, None, 0.0)


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 8)).round(3)
    vectors[5] = vectors[17] = vectors[40]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, 5).collect()
    near = vectors @ vectors.T
    hits = 0
    for query in range(0, 300, 20):
        order = [k for k in np.lexsort((np.arange(300), -near[query])) if k != query][:5]
        mine = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        hits += len({k for _, k in mine} & set(order))
        assert [r for r, _ in mine] == [1, 2, 3, 4, 5]
    assert hits >= 0.9 * 15 * 5


def test_neighbours_of_vectors_of_all_sizes(spark):
    # the longest vector is nearest to every other, whatever the unit
    for unit in (1e-9, 1.0, 1e9):
        rows = [(k, [unit * (k + 1), unit]) for k in range(50)]
        found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 3, 2)
        assert [r.vec_id for r in found.orderBy("rank").collect()] == [49, 48]


def test_operators_take_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    turns = spark.createDataFrame([], "conv_id long, turn int, text string")
    results = [
        quotes.reply_threads(turns),
        suffix_tree.score(docs, suffix_tree.fit(docs.select("text"))),
        language.identify_languages(docs, language.fit_text_model(docs), declared="lang", host="source"),
        neighbours.nearest(vectors, F.col("vec_id") % 20 == 0),
        licences.scan_licences(docs),
        quality.quality_flags(docs),
        mixing.balanced_copies(words.word_counts(docs, column="size")),
        packing.pack_sequences(docs.selectExpr("doc_id", "0 as piece", "1L as length"), 64),
    ]
    assert [found.collect() for found in results] == [[]] * len(results)


def test_quotes_link_to_first_speakers(spark):
    # a made-up mail thread
    rows = [
        (1, 0, "Shall we meet on Monday?"), (1, 1, "An unrelated note"),
        (1, 2, "On Friday Kim wrote:\n> shall we  meet on Monday?\nYes, at ten."),
        (1, 3, ">> Shall we meet on Monday?\n> Yes, at ten.\n\nGood."), (2, 0, "> Yes, at ten.\nWho said so?"), (None, None, None),
        (3, 0, "How do I read a table?"), (3, 1, "> How do I read a table?\n\nLike this:\n>>> import csv\n>>> csv.reader(f)\n"),
        (3, 2, "An author wrote:\n> Words from a book.\nOn Monday Lee wrote:\n> Words from elsewhere.\nTrue."),
    ]
    found = quotes.reply_threads(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()
    assert [tuple(r) for r in found] == [
        (None, None, "", None, None),
        (1, 0, "Shall we meet on Monday?", None, 0), (1, 2, "Yes, at ten.", 0, 0), (1, 3, "Good.", 2, 0),
        (1, 1, "An unrelated note", None, 1), (2, 0, "> Yes, at ten.\nWho said so?", None, 0),
        (3, 0, "How do I read a table?", None, 0), (3, 1, "Like this:\n>>> import csv\n>>> csv.reader(f)", 0, 0),
        (3, 2, "An author wrote:\n> Words from a book.\nTrue.", None, 2),
    ]


def test_parts_of_messages_link_to_their_speakers(spark):
    # a made-up thread whose replies quote a line, a paragraph that was wrapped anew, and parts around their answers
    rows = [
        (1, 0, "Hello all,\nthe hall is free on Monday.\n\nWho brings\nthe old piano?\n\nThanks"),
        (1, 1, "Hello all,\nthe roof leaks.\nSend a plumber.\nThanks"),
        (1, 2, "> the hall is free on Monday.\nGood."), (1, 3, "> Who brings the\n> old piano?\nI do."),
        (1, 4, "> Hello all,\n> the roof leaks.\nSince when?\n> Send a plumber.\nTomorrow."), (1, 5, "> Nobody said this.\nNo."),
    ]
    found = quotes.reply_threads(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()
    assert {r.turn: (r.reply_to, r.thread) for r in found} == {0: (None, 0), 1: (None, 1), 2: (0, 0), 3: (0, 0), 4: (1, 1), 5: (None, 5)}
    assert {r.turn: r.text for r in found}[4] == "Since when?\nTomorrow."
