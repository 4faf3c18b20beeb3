"""Language identification down to the spans of a mixed-language text.

Each language has counts of letter triples and of scripts, learned from all
labelled documents. A word is scored in every language whose texts use the
word's script. The most likely sequence of languages over a text's words is then
found with a penalty for each switch (the Viterbi algorithm), so that a name or
a loan word doesn't break a span while a quoted sentence is one of its own.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.batches import portions, words_of
from bourse.llm.storage import corpus_table

TRIPLES = 1 << 15
UNKNOWN = "und"
SPAN = "struct<start: bigint, length: bigint, lang: string>"

#: First code points of Unicode's ranges by script; a range ends where the next one starts.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"), (0x0700, "other"),
    (0x0750, "Arabic"), (0x0780, "other"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"), (0x0B00, "Odia"),
    (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"), (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"),
    (0x0F00, "Tibetan"), (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x13A0, "other"), (0x1780, "Khmer"),
    (0x1800, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"),
    (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "Latin"), (0xFB10, "other"), (0xFF21, "Latin"), (0xFF5B, "other"),
    (0xFF66, "Kana"), (0xFFA0, "other"), (0x20000, "Han"), (0x323B0, "other"),
]
SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_CODES = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])


@cache
def character_kinds() -> np.ndarray:
    """For each code point up to the last script's end: 1 for a letter, 2 for a mark that joins one, else 0."""
    return np.array([{"L": 1, "M": 2}.get(unicodedata.category(chr(c))[0], 0) for c in range(SCRIPTS[-1][0] + 1)], np.int8)


@dataclass
class WordFeatures:
    """The distinct words of some texts: per word its letters and script, and per letter triple its word and bucket."""

    letters: np.ndarray
    script: np.ndarray
    owner: np.ndarray
    bucket: np.ndarray


def word_features(words: pa.Array) -> WordFeatures:
    """Triples end at a letter or just behind a word's last one; other characters than letters separate."""
    joined = np.frombuffer("".join(f" {w}" for w in words.to_pylist()).encode("utf-32-le", "surrogatepass") + b" \0\0\0", np.uint32).astype(np.int64)
    owner = np.cumsum(joined == 32) - 1
    kinds = character_kinds()[np.minimum(joined, SCRIPTS[-1][0])]
    letter, inner = kinds == 1, kinds > 0
    code = np.where(inner, joined, 0)
    last = np.concatenate([[0], code[:-1]])
    before = np.where(last == 0, 0, np.concatenate([[0, 0], code[:-2]]))
    ends = np.flatnonzero(inner | (last > 0))
    # The blank behind a word belongs to the next one by count.
    owners = owner[ends] - (joined[ends] == 32)
    mixed = (before[ends] * 0x9E3779B1 + last[ends] * 0x85EBCA6B + code[ends] * 0xC2B2AE35) & 0xFFFFFFFF
    bucket = (mixed ^ mixed >> 15) * 0x2C1B3C6D >> 12 & TRIPLES - 1
    letters = np.bincount(owner[letter], minlength=len(words) + 1)[:len(words)]
    script = np.zeros(len(words), np.int64)
    at = np.flatnonzero(letter)[::-1]
    script[owner[at]] = SCRIPT_CODES[np.searchsorted(SCRIPT_STARTS, joined[at], "right") - 1]
    return WordFeatures(letters, script, owners, bucket)


@dataclass
class LanguageModel:
    """Log-probabilities of letter triples by language, and which scripts each language uses."""

    languages: list[str]
    triples: np.ndarray
    uses: np.ndarray

    def word_scores(self, words: WordFeatures) -> np.ndarray:
        """Log-likelihood of each word in each language; minus infinity where the script rules the language out."""
        scores = np.stack([np.bincount(words.owner, triples[words.bucket], len(words.letters)) for triples in self.triples], axis=1)
        fits = self.uses[:, words.script].T
        fits |= ~fits.any(axis=1, keepdims=True) | (words.letters == 0)[:, None]
        return np.where(fits, scores, -np.inf)


def learn_languages(docs: DataFrame, least_share: float = 0.01) -> LanguageModel:
    """Learn from every row of `docs` (text, lang) that has a lang.

    Tasks return sums per language and bucket, so the shuffle and what reaches
    the Spark driver are bounded by the number of languages times TRIPLES. A
    language uses a script if at least `least_share` of its words are in it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            first = 0
            for texts in portions(batch["text"]):
                sizes, flat = words_of(pc.utf8_lower(texts))
                encoded = flat.dictionary_encode()
                features, word = word_features(encoded.dictionary), encoded.indices.to_numpy()
                langs = batch["lang"].slice(first, len(texts)).dictionary_encode()
                owner = np.repeat(langs.indices.to_numpy(), sizes)
                for number, lang in enumerate(langs.dictionary.to_pylist()):
                    times = np.bincount(word[owner == number], minlength=len(features.letters))
                    found = np.concatenate([np.bincount(features.bucket, times[features.owner], TRIPLES),
                                            np.bincount(features.script, times * (features.letters > 0), len(SCRIPT_NAMES))])
                    sums[lang] = sums.get(lang, 0) + found
                first += len(texts)
        for lang, found in sums.items():
            buckets = np.append(np.flatnonzero(found), -1)  # a language without any letter is known too
            counts = np.where(buckets < 0, 0, found[buckets]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(buckets), pa.string()), pa.array(buckets, pa.int32()), pa.array(counts)], ["lang", "bucket", "n"])

    rows = docs.where("lang is not null").select("text", "lang").mapInArrow(count, "lang string, bucket int, n long")
    table = rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).where("bucket >= 0 or n = 0").toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((len(languages), TRIPLES + len(SCRIPT_NAMES)))
    table = table[table["bucket"] >= 0]
    counts[np.searchsorted(languages, table["lang"].to_numpy(str)) if len(table) else [], table["bucket"]] = table["n"]
    triples, scripts = counts[:, :TRIPLES] + 0.1, counts[:, TRIPLES:]
    uses = scripts >= np.maximum(least_share * scripts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(languages, np.log(triples / triples.sum(axis=1, keepdims=True)), uses)


def best_sequences(scores: np.ndarray, word: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path through its text, where each switch costs `penalty`.

    `word` indexes `scores`, text after text. All texts take each step together,
    the longest first, so that those still going on are always the first ones.
    """
    order = np.argsort(-sizes, kind="stable")
    starts = (np.cumsum(sizes) - sizes)[order]
    going = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
    total = np.zeros((len(sizes), scores.shape[1]))
    stays, best = np.ones((len(word), scores.shape[1]), bool), np.zeros(len(word), np.int32)
    for step, count in enumerate(going):
        at, now = starts[:count] + step, total[:count]
        if step:
            best[at] = leader = now.argmax(axis=1)
            switched = now[np.arange(count), leader][:, None] - penalty
            stays[at] = now >= switched
            np.maximum(now, switched, out=now)
        now += scores[word[at]]
    path, current = np.zeros(len(word), np.int32), total.argmax(axis=1)
    for step in range(len(going) - 1, -1, -1):
        count = going[step]
        at, now = starts[:count] + step, current[:count]
        path[at] = now
        current[:count] = np.where(stays[at, now], now, best[at])
    return path


def _identified(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    sizes, flat = words_of(pc.utf8_lower(texts))
    encoded = flat.dictionary_encode()
    features, word = word_features(encoded.dictionary), encoded.indices.to_numpy()
    count, names = len(model.languages), np.array([*model.languages, UNKNOWN], object)
    owner = np.repeat(np.arange(len(texts)), sizes)
    path = best_sequences(model.word_scores(features), word, sizes, penalty) if count else np.zeros(len(word), np.int32)
    letters = np.bincount(owner * (count + 1) + path, features.letters[word], len(texts) * (count + 1)).reshape(-1, count + 1)
    every, chosen = letters.sum(axis=1), letters.argmax(axis=1)
    found = (every > 0) & (count > 0)
    score = np.where(found, letters.max(axis=1) / np.maximum(every, 1), 0.0)

    spoken = found[owner]
    first = np.flatnonzero(spoken & ((np.diff(owner, prepend=-1) != 0) | (np.diff(path, prepend=-1) != 0)))
    starts = np.cumsum(sizes) - sizes
    ends = np.minimum(np.append(first[1:], len(word)), (starts + sizes)[owner[first]])
    spans = pa.StructArray.from_arrays([pa.array(first - starts[owner[first]], pa.int64()), pa.array(ends - first, pa.int64()),
                                        pa.array(names[path[first]], pa.string())], ["start", "length", "lang"])
    offsets = pa.array(np.searchsorted(owner[first], np.arange(len(texts) + 1)), pa.int32())
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, spans), pa.array(names[np.where(found, chosen, count)], pa.string()),
                                       pa.array(score)], ["spans", "lang", "score"])


def identify(text: Column, model: LanguageModel, penalty: float = 12.0) -> Column:
    """A struct of a text's `spans` (first word, words, lang), its main `lang` and that one's share of all letters as `score`.

    A null text, one without a letter and any text under a model that has learned
    nothing are 'und' with score 0 and no spans. Ties go to the first language by name.
    """
    @F.arrow_udf(f"struct<spans: array<{SPAN}>, lang: string, score: double>")
    def identified(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_identified(portion, model, penalty) for portion in portions(texts)] or [_identified(texts, model, penalty)])

    return identified(text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of every document, learned from the two thirds that aren't held out by a checksum of the id."""
    docs = corpus_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
