"""Find licence notices in texts by a positional index of rare words.

Notices are templates.  A file is looked up by the words of a notice that are rarest in
the corpus; their postings must agree on where the notice starts, and the phrase that
names the licence must stand where that start puts it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atheneum.llm import words as W

# Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Label, mandatory phrase and notice; words in lower case, without punctuation.
NOTICES = (
    ("mit", "mit license", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("gpl", "general public license", "licensed under the gnu general public license version 3"),
    ("gpl", "general public license", "redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "lesser general public license", "under the terms of the gnu lesser general public license"),
    ("agpl", "affero general public license", "under the terms of the gnu affero general public license"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "bsd license", "released under the bsd license"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
    ("isc", "permission to use copy modify and or distribute", "permission to use copy modify and or distribute this software for any purpose"),
    ("cc-by", "cc by 4 0", "licensed under cc by 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
)
# Rarest words of a notice that are looked up, and the share of their weight that must agree on a start.
RARE_WORDS = 4
MIN_AGREEMENT = 0.6


def _hashed(text: str) -> np.ndarray:
    block = next(W.blocks(pa.array([text])))
    start, end, _ = W.spans(block, W.NON_WORD)
    return W.hashes(block.data, start, end)


def word_rarity(texts: DataFrame) -> dict[int, float]:
    """Inverse document frequency of every word of the notices, over all texts of a one-column frame."""
    vocabulary = np.unique(np.concatenate([_hashed(notice) for _, _, notice in NOTICES]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros(len(vocabulary), np.int64), 0
        for batch in batches:
            for block in W.blocks(batch.column(0)):
                start, end, row = W.spans(block, W.NON_WORD)
                word = W.hashes(block.data, start, end)
                at = np.minimum(np.searchsorted(vocabulary, word), len(vocabulary) - 1)
                hit = vocabulary[at] == word
                pairs = np.unique(at[hit] * block.rows + row[hit])
                held += np.bincount(pairs // block.rows, minlength=len(vocabulary))
                rows += block.rows
        yield pa.RecordBatch.from_arrays([pa.array([*range(len(vocabulary)), -1]), pa.array([*held, rows])], ["word", "n"])

    found = dict(texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect())
    total = found.pop(-1, 0)
    return {int(vocabulary[k]): float(np.log((total + 1) / (n + 0.5))) + 0.01 for k, n in found.items()}


def _starts(word: np.ndarray, row: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Indexes at which the words of ``phrase`` stand in a row."""
    at = np.flatnonzero(word == phrase[0])
    at = at[at + len(phrase) <= len(word)]
    for k in range(1, len(phrase)):
        at = at[word[at + k] == phrase[k]]
    return at[row[at] == row[at + len(phrase) - 1]]


def scan_licences(docs: DataFrame, rarity: dict[int, float] | None = None, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add what licences every text names.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number, first and last
    place of the phrases that name a licence (places NULL without any);
    ``base_labels`` of these phrases and ``labels`` with those of matched notices,
    sorted and joined by commas; ``score``: the agreement of the best notice or
    phrase, from 0 to 1.  NULL and empty texts name none.
    """
    rarity = word_rarity(docs.select(text)) if rarity is None else rarity
    phrases = [(label, _hashed(phrase)) for phrase, label in PHRASES.items()]
    notices = []
    for label, phrase, notice in NOTICES:
        words, must = _hashed(notice), _hashed(phrase)
        weight = np.array([rarity.get(int(w), 1.0) for w in words])
        rare = np.argsort(-weight, kind="stable")[:RARE_WORDS]
        shift = int(_starts(words, np.zeros(len(words), np.int64), must)[0])
        notices.append((label, must, shift, [(int(k), words[k], weight[k] / weight[rare].sum()) for k in rare]))
    looked_up = np.unique([rare for *_, postings in notices for _, rare, _ in postings])

    def measure(block: W.Block) -> dict[str, object]:
        start, end, row = W.spans(block, W.NON_WORD)
        word = W.hashes(block.data, start, end)
        n_words = np.bincount(row, minlength=block.rows)
        first_of_row = np.cumsum(n_words) - n_words
        n_base, score = np.zeros(block.rows, np.int64), np.zeros(block.rows)
        low, high = np.full(block.rows, np.iinfo(np.int64).max), np.full(block.rows, -1)
        base: list[set[str]] = [set() for _ in range(block.rows)]
        for label, phrase in phrases:
            at = _starts(word, row, phrase)
            here, place = row[at], at - first_of_row[row[at]]
            np.add.at(n_base, here, 1)
            np.minimum.at(low, here, place)
            np.maximum.at(high, here, place)
            score[here] = 1.0
            for r in set(here.tolist()):
                base[r].add(label)
        found = [set(x) for x in base]
        places = np.flatnonzero(np.isin(word, looked_up))
        for label, must, shift, postings in notices:
            # every posting proposes where the notice starts; agreeing postings add up
            hits = [(places[word[places] == rare] - place, weight) for place, rare, weight in postings]
            origins, which = np.unique(np.concatenate([x for x, _ in hits]), return_inverse=True)
            agreed = np.bincount(which, np.concatenate([np.full(len(x), weight) for x, weight in hits]), len(origins))
            likely = np.flatnonzero(agreed >= MIN_AGREEMENT)
            if not len(likely):
                continue
            named = _starts(word, row, must)
            near = likely[np.isin(origins[likely] + shift, named)]
            for r, share in zip(row[origins[near] + shift].tolist(), agreed[near].tolist(), strict=True):
                found[r].add(label)
                score[r] = max(score[r], min(1.0, share))
        none = n_base == 0
        return {
            "n_words": n_words.astype(np.int64),
            "n_base": n_base,
            "first_word": pa.array(low, mask=none),
            "last_word": pa.array(high, mask=none),
            "base_labels": [",".join(sorted(x)) for x in base],
            "labels": [",".join(sorted(x)) for x in found],
            "score": score,
        }

    kinds = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long"}
    kinds |= {"base_labels": "string", "labels": "string", "score": "double"}
    return W.add_measures(docs, text, kinds, measure, keep_text)
