"""Test the n-gram language model against a recursive reference model, and language identification on held-out texts."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ladlehouse.llm import language_id, queries
from ladlehouse.llm.hash_arrays import look_up, get_shard_ids, write_shard
from ladlehouse.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    estimate_discounts,
    fit_kneser_ney,
)
from ladlehouse.llm.language_id import (
    CharacterNgrams,
    filter_by_language,
    fit_language_identifier,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_prose,
    split_words,
)

START, END = "<s> ", "</s> "


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order, ngram_counts = order, Counter()
        for text in texts:
            tokens = [START, *split_words(text), END]
            for end in range(2, len(tokens) + 1):
                ngram_counts.update(
                    tuple(tokens[end - length : end])
                    for length in range(1, min(order, end) + 1)
                )
        continuation_counts = Counter(ngram[1:] for ngram in ngram_counts)
        self.followers = defaultdict(dict)
        count_of_counts = Counter()
        for ngram, count in ngram_counts.items():
            adjusted = (
                count
                if len(ngram) == order or ngram[0] == START
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = adjusted
            count_of_counts[len(ngram), adjusted] += 1
        self.discounts = [
            estimate_discounts(
                *(count_of_counts[n + 1, count] for count in (1, 2, 3, 4))
            )
            for n in range(order)
        ]

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.followers[()]) + 1)
        )
        if not (counts := self.followers.get(context)):
            return lower_order_prob
        discounts = self.discounts[len(context)]
        word_count = counts.get(word, 0)
        discounted_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            word_count
            - discounts[min(word_count, 3)]
            + discounted_mass * lower_order_prob
        ) / sum(counts.values())

    def score(self, text):
        tokens = (START, *split_words(text), END)
        ngrams = (
            (tokens[max(0, i - self.order + 1) : i], tokens[i])
            for i in range(1, len(tokens))
        )
        return sum(math.log10(self.probability(*ngram)) for ngram in ngrams)


def test_discounts_match_formula_or_fall_back():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx((0, 0.5, 1.4, 2))
    assert (
        estimate_discounts(5, 0, 1, 1)
        == estimate_discounts(10, 1, 50, 1)
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("shard_bits", [0, 3])
@pytest.mark.parametrize("size", [0, 1, 5000])
def test_hash_array_lookup_returns_stored_value_or_zero(tmp_path, shard_bits, size):
    present, absent = np.sort(
        np.random.default_rng(size).integers(0, 2**64, (2, size), np.uint64)
    )
    counts = np.arange(size) % 300 * 2**33 + 1
    for shard in range(2**shard_bits):
        shard_mask = get_shard_ids(present, shard_bits) == shard
        write_shard(
            f"file:{tmp_path}",
            shard,
            shard_bits,
            present[shard_mask],
            [counts[shard_mask]],
        )
    lookup_keys = np.concatenate(
        [present[::-1], absent, np.array([0, 2**64 - 1], np.uint64)]
    )
    assert look_up(str(tmp_path), shard_bits, lookup_keys, 1)[0].tolist() == [
        *counts[::-1],
        *[0] * (size + 2),
    ]


@pytest.mark.parametrize("order", [1, 3, 5])
def test_reloaded_model_matches_reference_scores(spark, tmp_path, order):
    rows = make_edge_case_rows()
    fit_kneser_ney(
        documents(spark, rows), str(tmp_path / "model"), order=order, shard_bytes=30_000
    )
    model = KneserNeyModel.load(spark, str(tmp_path / "model"))
    reference = ReferenceNgramModel([r[1] for r in rows], order)
    texts = [
        *EDGE_CASE_TEXTS[:-2],
        generate_prose(1)[:200],
        generate_prose("unseen", 30),
        "wholly unknown words",
    ]
    for text, actual in (
        documents(spark, list(enumerate(texts)))
        .select("text", model.score("text"))
        .collect()
    ):
        assert actual.score == pytest.approx(reference.score(text))
        assert actual.perplexity == pytest.approx(
            10 ** (-actual.score / (len(split_words(text)) + 1))
        )


def test_reference_probabilities_sum_to_one():
    model = ReferenceNgramModel(["a b a b c", "b a b", "a", ""], 3)
    for context in [(START,), (START, "a"), ("a", "b"), ("c", "a"), ("?", "?")]:
        assert sum(
            model.probability(context, word) for word in ("a", "b", "c", END, "?")
        ) == pytest.approx(1)


def test_empty_model_has_perplexity_one_and_cannot_be_overwritten(spark, tmp_path):
    model = fit_kneser_ney(documents(spark, []), str(tmp_path))
    assert documents(spark, [(1, "a b")]).select(model.score("text")).first()[0] == (
        3,
        0,
        0,
        0,
        1,
    )
    with pytest.raises(FileExistsError):
        fit_kneser_ney(documents(spark, []), str(tmp_path))


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_folder):
    texts = dict(
        spark.read.parquet(f"{medium_folder}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    tokens = {doc_id: [*split_words(text), END] for doc_id, text in texts.items()}
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()
    actual = queries.language_model_scores(spark, medium_folder).collect()
    for row in actual:
        frequencies = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out,
            len(frequencies),
            sum(map(bool, frequencies)),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / (total + len(counts) + 1)) for c in frequencies)
        )
    assert len(actual) == len(texts)
    assert np.mean([row.score > row.base_score for row in actual if row.held_out]) > 0.8


def test_ngram_counts_are_independent_of_window_size_and_batching(monkeypatch):
    def count_ngrams(texts):
        bucket_counts = [Counter() for _ in texts]
        for chunk in CharacterNgrams().count(pa.array(texts, pa.string())):
            for row, bucket, count in zip(*chunk, strict=True):
                bucket_counts[row][bucket] += count
        return bucket_counts

    texts = ["ab", None, "AB", "c", generate_prose(1), "", "😀я"]
    unbatched = [count_ngrams([text])[0] for text in texts]
    assert [counts.total() for counts in unbatched] == [
        3,
        0,
        3,
        1,
        4 * len(generate_prose(1)) - 6,
        0,
        3,
    ]
    assert count_ngrams(texts) == unbatched and unbatched[0] == unbatched[2]
    monkeypatch.setattr(language_id, "_WINDOW", 16)
    assert count_ngrams(texts) == unbatched


def test_identifies_languages_and_marks_texts_without_letters_undetermined(spark):
    training = [
        (n, generate_prose(n, 40, lang), lang, "web")
        for n in range(20)
        for lang in SYLLABLES
    ]
    model = fit_language_identifier(
        documents(
            spark,
            [*training, (1, None, "xx", "web"), (2, generate_prose(0), None, None)],
        )
    )
    cases = {
        generate_prose("new", 8, lang): lang for lang in SYLLABLES
    } | dict.fromkeys([None, "", "12 + 3 😀"], "und")
    cases[f"{generate_prose(1, 2000)} {generate_prose(1, 30_000, 'ru')}"] = "ru"
    df = documents(spark, list(enumerate(cases)))
    for text, prediction in df.select("text", model.predict(spark, "text")).collect():
        assert prediction.lang_pred == cases[text]
        assert (
            prediction.score == 0
            if cases[text] == "und"
            else 0.9 < prediction.score <= 1
        )
    recognized = {row for row in df.collect() if cases[row.text] != "und"}
    assert set(filter_by_language(df, model).collect()) == recognized
    assert [
        cases[row.text]
        for row in filter_by_language(df, model, languages=["de"]).collect()
    ] == ["de"]


def test_language_identifier_handles_ties_and_empty_training_set(spark):
    df = documents(spark, [(1, "same", "b", None), (2, "same", "a", None)])
    tied = fit_language_identifier(df)
    empty = fit_language_identifier(documents(spark, []))
    assert df.select(
        tied.predict(spark, "text"), empty.predict(spark, "text")
    ).first() == (("a", 0.5), ("und", 0))
    assert (
        filter_by_language(df, tied).count(),
        filter_by_language(df, empty).count(),
    ) == (0, 2)
    with pytest.raises(ValueError, match="only 1 languages"):
        fit_language_identifier(df, CharacterNgrams(bucket_bits=26))


def test_held_out_language_accuracy_on_sample_corpus(spark, medium_folder):
    labels_df = spark.read.parquet(f"{medium_folder}/documents.parquet")
    predictions_df = (
        queries.language_predictions(spark, medium_folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97
