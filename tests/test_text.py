"""Tests for individual text cleaning steps, the stemmer, the tokenizers and their composition."""

import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import RegexTokenizer, Tokenizer
from pyspark.sql import functions as F

from reeltone.functions import stemming, text
from reeltone.functions.cleaning import NO_CLEANING, STANDARD_STEPS, Cleaner
from reeltone.functions.stemming import stem
from reeltone.functions.tokens import positional_tokens, raw_tokens
from reeltone.functions.word_batches import stem_words
from reeltone.plans.text_sql import stems_of
from reeltone.runtime import create_dataframe
from tests.made_up import EDGE_CASE_TEXTS
from tests.support import physical_plan, run_sql, write_tables

STOP_WORDS = ("the", "and", "a", "in", "at", "is", "don't")


def apply(spark, column_fn, texts):
    df = create_dataframe(spark, [(value,) for value in texts], "text STRING")
    return [value for (value,) in df.select(column_fn(F.col("text"))).collect()]


@pytest.mark.parametrize(
    ("step", "before", "after"),
    [
        ("lowercase", "İ ΟΔΟΣ Ä", "i\u0307 οδος ä"),
        ("tags", "good<br />film &amp; cast", "goodfilm &amp; cast"),
        ("punctuation", "don't--stop…", "don t stop…"),
        ("white_space", " a\t\n b\u200b", " a b\u200b"),
        ("digits", "r2d2 ２", "rd ２"),
        ("stop_words", "the good and the good", "good good"),
        ("short_words", "så som i 🎬🍿", "som"),
        ("stems", "television  college", "televis colleg"),
    ],
)
def test_single_step(spark, step, before, after):
    assert apply(spark, Cleaner(STOP_WORDS, [step]).clean, [before, None, ""]) == [
        after,
        None,
        "",
    ]


def test_standard_cleaning(spark):
    expected_by_input = {
        '" Så som i': "som",
        '"A Thief in the': "thief",
        '"A bored television': "bore televis",
        '"A death at a college': "death colleg",
        '"A wrong-doer is': "wrong doer",
    }
    assert apply(spark, Cleaner(STOP_WORDS).clean, expected_by_input) == list(
        expected_by_input.values()
    )


@pytest.mark.parametrize(
    "pair",
    """caresses:caress ponies:poni ties:ti cats:cat feed:feed agreed:agre plastered:plaster bled:bled motoring:motor
    sing:sing conflated:conflat troubled:troubl sized:size hopping:hop falling:fall hissing:hiss fizzed:fizz
    failing:fail filing:file happy:happi sky:sky relational:relat rational:ration conformably:conform
    vietnamization:vietnam triplicate:triplic electrical:electr adoption:adopt opinion:opinion replacement:replac
    element:element probate:probat rate:rate cease:ceas controlled:control roll:roll generalizations:gener
    oscillators:oscil possibly:possibli apology:apologi ytterbed:ytterb cafés:café""".split(),
)
def test_stemmer_follows_published_porter_algorithm(pair):
    word, expected = pair.split(":")
    assert stem(word) == expected


def test_stemmer_matches_sql_implementation_on_synthetic_words(tmp_path):
    rng = random.Random(1)
    suffixes = [
        *stemming.PLURALS,
        *stemming.DOUBLE_SUFFIXES,
        *stemming.DERIVATIONAL_SUFFIXES,
        *stemming.RESIDUAL_SUFFIXES,
    ]
    suffixes += ["ed", "eed", "ing", "y", "e", "ll"] * 4
    words = {
        "".join(
            rng.choices("aeioyybltswzé", k=rng.randrange(1, 6))
            + rng.choices(suffixes, k=rng.randrange(3))
        )
        for _ in range(30_000)
    }
    stems = run_sql(
        f"FROM {stems_of('stop_words')}",
        write_tables(tmp_path, stop_words=[(word,) for word in words]),
    )
    assert {row["word"]: row["stem"] for row in stems.to_pylist()} == {
        word: stem(word) for word in words
    }


def test_stemming_works_across_small_batches(spark, session_setting):
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    texts = [None, None, "", "cats ponies", None, "hopping"] * 8
    assert (
        apply(spark, stem_words, texts) == [None, None, "", "cat poni", None, "hop"] * 8
    )


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text("<<>>a\n$\\", max_size=12), min_size=40, max_size=40))
def test_strip_and_count_tags_match_reference_regex(spark, texts):
    actual = apply(
        spark,
        lambda column: F.struct(text.strip_tags(column), text.count_tags(column)),
        texts,
    )
    assert [tuple(pair) for pair in actual] == [
        re.subn("<[^>]+>", "", value) for value in texts
    ]


def test_many_unclosed_tags_take_linear_time(spark):
    pathological_text = "<b>" + "< " * 500_000
    start_time = time.monotonic()
    assert apply(spark, text.strip_tags, [pathological_text]) == [pathological_text[3:]]
    assert time.monotonic() - start_time < 20


@pytest.mark.parametrize("seed", range(8))
def test_composed_steps_match_sequential_application(spark, seed):
    cleaner = Cleaner(
        STOP_WORDS,
        STANDARD_STEPS if seed == 0 else random.Random(seed).sample(STANDARD_STEPS, 6),
    )
    expected = EDGE_CASE_TEXTS
    for step in cleaner.steps:
        expected = apply(spark, cleaner.with_steps([step]).clean, expected)
    assert apply(spark, cleaner.clean, EDGE_CASE_TEXTS) == expected


def test_cleaner_accepts_custom_functions_as_steps(spark):
    cleaner = Cleaner(STOP_WORDS, ["stop_words", F.reverse, "short_words"])
    assert apply(spark, cleaner.clean, ["the film is ok"]) == ["mlif"]


def test_unknown_step_raises_value_error():
    with pytest.raises(ValueError, match="spelling"):
        Cleaner(steps=["spelling"])


def test_bytes_are_decoded_before_cleaning(spark):
    assert apply(
        spark, lambda column: Cleaner().clean(column.cast("binary")), ["Cafés"]
    ) == ["café"]


def test_only_stemming_uses_python_udf(spark):
    df = spark.range(1).select(F.col("id").cast("string").alias("text"))
    assert "Python" not in physical_plan(
        df.select(Cleaner(STOP_WORDS, STANDARD_STEPS[:-1]).clean(F.col("text")))
    )
    assert (
        physical_plan(df.select(Cleaner(STOP_WORDS).terms(F.col("text")))).count(
            "ArrowEvalPython"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("ours", "theirs"), [(positional_tokens, Tokenizer), (raw_tokens, RegexTokenizer)]
)
def test_tokenizers_match_mllib(spark, ours, theirs):
    df = create_dataframe(
        spark,
        [(value,) for value in EDGE_CASE_TEXTS if value is not None],
        "text STRING",
    )
    tokenized_df = (
        theirs(inputCol="text", outputCol="theirs")
        .transform(df)
        .withColumn("ours", ours(df.text))
    )
    for row in tokenized_df.collect():
        assert row.ours == row.theirs


def test_terms_drop_markup_tokens_and_are_never_null(spark):
    texts = ["Good &amp; AMP  good", None]
    assert apply(spark, Cleaner().terms, texts) == [["good", "good"], []]
    assert apply(spark, Cleaner(steps=["lowercase", "punctuation"]).terms, texts) == [
        ["good", "good"],
        [],
    ]
    assert apply(spark, NO_CLEANING.terms, texts) == [["good", "&amp;", "", "good"], []]


def test_dropped_tokens_are_configurable(spark):
    assert apply(
        spark, Cleaner(steps=(), dropped_tokens=["amp", "The"]).terms, ["THE amp end"]
    ) == [["end"]]
    assert apply(spark, Cleaner(steps=(), dropped_tokens=[]).terms, ["amp end"]) == [
        ["amp", "end"]
    ]


def test_words_without_known_suffix_skip_stemming_steps(monkeypatch):
    monkeypatch.setattr(stemming, "_STEPS", (str.upper,))
    assert [stem(word) for word in ("film", "château", "", "films")] == [
        "film",
        "château",
        "",
        "FILMS",
    ]
