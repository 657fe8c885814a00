"""Text encoders, and fusion of text embeddings with fan profile features.

An encoder takes any number of ``text`` rows per key and pools them into one unit vector, so a long
stage can be encoded in pieces across many tasks without truncation.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convolytics.errors import InputError
from convolytics.functions.messages import or_zero
from convolytics.functions.text import WORD_CHARACTERS, strip, words
from convolytics.functions.vectors import is_valid_vector
from convolytics.operators.joins import is_small, lookup_join
from convolytics.profiling.prompts import NOT_MENTIONED
from convolytics.schemas import (
    PAIR_KEY,
    PROFILE_FIELDS,
    PROFILE_SCORES,
    STAGE_KEY,
    VECTOR,
)
from convolytics.sources.workspace import materialize

_PASSAGE_CHARS = 50_000


def filter_valid_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """Return the rows whose ``embedding`` has exactly ``width`` elements, all finite."""
    return vectors.filter(is_valid_vector("embedding", width))


def _split_into_passages(text_col: str, chars: int) -> Column:
    """Split text at word boundaries into consecutive passages of about ``chars`` characters."""
    return F.regexp_extract_all(
        text_col, F.lit(f"(?s).{{1,{chars}}}+[{WORD_CHARACTERS}]*+"), 0
    )


def split_and_repartition_long_texts(
    texts: DataFrame, chars: int = _PASSAGE_CHARS
) -> DataFrame:
    """Split long texts into passages and repartition them across all cores.

    Short texts are not shuffled.
    """
    is_long = F.octet_length("text") > chars
    passages = texts.filter(is_long).withColumn(
        "text", F.explode(_split_into_passages("text", chars))
    )
    num_partitions = texts.sparkSession.sparkContext.defaultParallelism
    return texts.filter(~is_long).union(passages.repartition(num_partitions))


def _pool_embeddings(
    df: DataFrame,
    keys: Sequence[str],
    known_words: Column,
    components: Sequence[Column],
) -> DataFrame:
    """Sum the vector components per key and L2-normalise the result. Zero vectors stay zero."""
    vector_sum = F.array(*[F.zeroifnull(F.sum(component)) for component in components])
    sums = df.groupBy(*keys).agg(
        F.sum(known_words).alias("known_words"), vector_sum.alias("sum")
    )
    norm = F.sqrt(F.aggregate("sum", F.lit(0.0), lambda acc, x: acc + x * x))
    divisor = F.when(F.col("length") > 0, F.col("length")).otherwise(1.0)
    unit_vector = F.transform("sum", lambda x: x / divisor).cast(VECTOR)
    return sums.withColumn("length", norm).select(
        *keys, "known_words", unit_vector.alias("embedding")
    )


class Encoder(ABC):
    """Base class for encoding texts as ``width``-dimensional vectors."""

    width: int

    @abstractmethod
    def encode(self, texts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per key, with ``known_words`` and ``embedding``."""


class WordVectorEncoder(Encoder):
    """Sums a text's word vectors, skipping out-of-vocabulary words."""

    def __init__(self, word_vectors: DataFrame):
        size = F.size("embedding")
        min_width, self.width = word_vectors.agg(F.min(size), F.max(size)).first()
        if not self.width or min_width != self.width:
            raise InputError("Word vectors must be present and all of one length")
        self.word_vectors = word_vectors

    def encode(self, texts: DataFrame, keys: Sequence[str]) -> DataFrame:
        tokens = texts.select(*keys, F.explode_outer(words("text")).alias("word"))
        vector = F.col("embedding")
        row_weight = 1 + self.width / 25
        if is_small(self.word_vectors, row_weight):
            frequency = F.lit(1)
            token_vectors = tokens.join(F.broadcast(self.word_vectors), "word", "left")
        else:
            # This join needs a shuffle, so pre-aggregate to one row per key and word.
            word_counts, frequency = tokens.groupBy(*keys, "word").count(), F.col(
                "count"
            )
            token_vectors = lookup_join(
                materialize(word_counts),
                self.word_vectors,
                ["word"],
                "left",
                row_weight,
            )
        components = [vector[i].cast("double") * frequency for i in range(self.width)]
        return _pool_embeddings(
            token_vectors, keys, vector.isNotNull().cast("int") * frequency, components
        )


class HashingEncoder(Encoder):
    """Signed feature hashing (Weinberger et al., 2009). Purely lexical, but needs no weights."""

    def __init__(self, width: int = 64):
        self.width = width

    def encode(self, texts: DataFrame, keys: Sequence[str]) -> DataFrame:
        tokens = texts.select(*keys, F.explode_outer(words("text")).alias("word"))
        word_hash = F.when(F.col("word").isNotNull(), F.xxhash64("word"))
        hashed_tokens = tokens.withColumns(
            {"slot": F.pmod(word_hash, self.width), "sign": F.signum(word_hash)}
        )
        components = [
            F.when(F.col("slot") == i, F.col("sign")) for i in range(self.width)
        ]
        return _pool_embeddings(
            hashed_tokens, keys, F.col("slot").isNotNull().cast("int"), components
        )


class ModelEncoder(Encoder):
    """Wraps any sentence encoder.

    ``load_model`` runs once per worker and returns a function that maps texts to a matrix. These
    models have a limited input length, so texts are split into passages of about ``passage_chars``
    characters, and the passage vectors are weighted by word count.
    """

    def __init__(
        self,
        load_model: Callable[[], Callable[[np.ndarray], np.ndarray]],
        width: int,
        passage_chars: int = 1_000,
        batch_size: int = 64,
    ):
        self.width = width
        self.passage_chars = passage_chars
        self.predict = predict_batch_udf(
            load_model, return_type=VECTOR, batch_size=batch_size
        )

    def encode(self, texts: DataFrame, keys: Sequence[str]) -> DataFrame:
        passage = F.explode_outer(_split_into_passages("text", self.passage_chars))
        passages = texts.select(*keys, passage.alias("text")).fillna({"text": ""})
        encoded = passages.withColumns(
            {"vector": self.predict("text"), "weight": F.size(words("text"))}
        )
        vector, weight = F.col("vector"), F.col("weight")
        return _pool_embeddings(
            encoded, keys, weight, [vector[i] * weight for i in range(self.width)]
        )


def append_pair_scores(
    vectors: DataFrame,
    pair_features: DataFrame,
    score_cols: Sequence[str] = tuple(PROFILE_SCORES),
    precision: str = "double",
) -> DataFrame:
    """Append each pair's unscaled scores to its stage vectors. Missing scores default to 0."""
    array_type = f"array<{precision}>"
    fused_vector = F.concat(
        F.col("embedding").cast(array_type),
        F.array(*map(or_zero, score_cols)).cast(array_type),
    )
    return vectors.join(pair_features, PAIR_KEY, "left").select(
        *STAGE_KEY, fused_vector.alias("embedding")
    )


def append_profile_embeddings(
    vectors: DataFrame, profiles: DataFrame, encoder: Encoder
) -> DataFrame:
    """Append each pair's profile embedding to its stage vectors, or zeros if it has no profile."""
    mentioned_fields = [
        F.when(F.lower(strip(field)) != NOT_MENTIONED.lower(), F.col(field))
        for field in PROFILE_FIELDS
    ]
    texts = profiles.select(
        *PAIR_KEY, F.concat_ws(" ", *mentioned_fields).alias("text")
    )
    encoded = encoder.encode(texts, PAIR_KEY).withColumnRenamed("embedding", "profile")
    zeros = F.array_repeat(F.lit(0.0).cast("float"), encoder.width)
    return vectors.join(encoded, PAIR_KEY, "left").select(
        *STAGE_KEY,
        F.col("profile").isNotNull().alias("has_profile"),
        F.zeroifnull("known_words").alias("profile_words"),
        F.concat("embedding", F.coalesce("profile", zeros)).alias("embedding"),
    )
