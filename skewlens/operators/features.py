"""Feature preparation for the playtime regressor.

Fitted state (one-hot vocabularies, per-position minima and maxima) is small
and bounded by the number of categories and the vector width; it is computed
with one aggregate job each and applied as literal expressions, so scoring
never rejoins the training data.  Everything per row is a Catalyst expression.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skewlens.functions.arrays import array_matrix, array_max, array_min, array_sum, merged_parts
from skewlens.functions.scalar import fill_missing, flag_title_type, log_target, round_rating, unit_hash

KEY = ["title_id", "steering_site_name", "country_iso_code", "country_dateint"]
FLAGS = ["is_season_finale", "is_kids", "is_original"]
RATING_COUNTS = ["imdb_user_rating_cnt", "imdb_user_review_cnt", "imdb_critic_review_cnt"]
NUMERIC_ORDER = ["is_season_finale", "runtime_minutes", "is_kids", "cluster_index", "is_original",
                 "days_since_launch_date", "mylist_add_7d", "imdb_user_rating_avg", "imdb_user_rating_cnt",
                 "imdb_user_review_cnt", "imdb_critic_review_cnt", "title_type"]
ONE_HOT_COLUMNS = [("genre", "genre_onehot"), ("original_language", "language_onehot"),
                   ("site_country_iso_code", "site_country_onehot")]
EMBED_COLUMNS = ["show_title_id", "season_title_id", "title_id"]
EMBED_DIM = 10
EMBED_SEED = 17
SPLIT_SEED = 10
CORRELATION_COLUMNS = ["title_id", "season_title_id", "show_title_id", "is_season_finale", "is_kids",
                       "is_original", "bytes_steered", "cluster_index", "days_since_launch_date", "mylist_add_7d",
                       "imdb_user_rating_avg", "imdb_user_rating_cnt", "imdb_user_review_cnt",
                       "imdb_critic_review_cnt", "title_type", "runtime_minutes", "playtime_minutes_steered"]

LOADED_COLUMNS = ["title_id", "season_title_id", "show_title_id", "is_season_finale", "is_kids", "is_original",
                  "site_country_iso_code", "bytes_steered", "steering_site_name", "cluster_index",
                  "days_since_launch_date", "genre", "mylist_add_7d", "imdb_user_rating_avg",
                  "imdb_user_rating_cnt", "imdb_user_review_cnt", "imdb_critic_review_cnt", "title_type",
                  "original_language", "runtime_minutes", "playtime_minutes_steered", "country_iso_code",
                  "country_dateint"]


def load_features(features: DataFrame, country: str | None = None, dateint: int | None = None) -> DataFrame:
    """The model's 21 columns plus country and day: rating rounded then NULL to 0, counts NULL to 0,
    title type as a 0/1 flag.  One output row per input row."""
    df = features
    if country is not None:
        df = df.where(F.col("country_iso_code") == F.lit(country))
    if dateint is not None:
        df = df.where(F.col("country_dateint") == F.lit(dateint))
    df = df.withColumns({"imdb_user_rating_avg": round_rating("imdb_user_rating_avg"),
                         "title_type": flag_title_type("title_type")})
    df = fill_missing(df, ["imdb_user_rating_avg", *RATING_COUNTS], 0)
    return df.select(*LOADED_COLUMNS)


def distinct_rows(loaded: DataFrame) -> DataFrame:
    """One row per (title, site, country, day); rows equal on that key are copies, equal throughout."""
    return loaded.distinct()


def with_label(df: DataFrame, minutes: str = "playtime_minutes_steered", out: str = "label") -> DataFrame:
    return df.withColumn(out, log_target(minutes))


CORR_SCHEMA = T.StructType([
    T.StructField("chunk", T.IntegerType()),
    T.StructField("sums", T.ArrayType(T.DoubleType())),
    T.StructField("lo", T.ArrayType(T.DoubleType())),
    T.StructField("hi", T.ArrayType(T.DoubleType())),
])


def _comoment_function(cols: list[str], shift: list[float]):
    k = len(cols)
    shift_arr = np.asarray(shift, dtype=np.float64)

    def run(batches):
        n = np.zeros((k, k)); s = np.zeros((k, k)); q = np.zeros((k, k)); c = np.zeros((k, k))
        lo = np.full((k, k), np.inf); hi = np.full((k, k), -np.inf)
        for rb in batches:
            if rb.num_rows == 0:
                continue
            x = np.column_stack([rb.column(i).to_numpy(zero_copy_only=False).astype(np.float64)
                                 for i in range(k)])
            mask = ~np.isnan(x)
            m = mask.astype(np.float64)
            z = np.where(mask, x - shift_arr, 0.0)
            n += m.T @ m
            s += z.T @ m
            q += (z * z).T @ m
            c += z.T @ z
            for j in range(k):
                rows = mask[:, j]
                if rows.any():
                    sub = np.where(mask[rows], x[rows], np.nan)
                    lo[:, j] = np.fmin(lo[:, j], np.nanmin(np.where(np.isnan(sub), np.inf, sub), axis=0))
                    hi[:, j] = np.fmax(hi[:, j], np.nanmax(np.where(np.isnan(sub), -np.inf, sub), axis=0))
        sums = np.concatenate([n.ravel(), s.ravel(), q.ravel(), c.ravel()])
        yield pa.RecordBatch.from_pydict(
            {"chunk": pa.array([0], pa.int32()), "sums": pa.array([sums.tolist()], pa.list_(pa.float64())),
             "lo": pa.array([lo.ravel().tolist()], pa.list_(pa.float64())),
             "hi": pa.array([hi.ravel().tolist()], pa.list_(pa.float64()))})
    return run


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns over rows where both are non-NULL.

    One pass over the data: each partition builds a co-moment sketch with
    masked matrix products (pairwise row counts, sums, sums of squares and
    cross products, about a global mean for accuracy, plus pairwise minima and
    maxima); Spark sums the sketches element-wise, so the driver receives one
    k×k summary whatever the row count.  A pair with fewer than two rows or a
    side that is constant on the shared rows (minimum = maximum) gets NULL.
    """
    cols = list(cols)
    k = len(cols)
    num = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    means = num.agg(*[F.avg(c).alias(c) for c in cols]).first()
    shift = [float(means[c]) if means[c] is not None else 0.0 for c in cols]
    sketch = merged_parts(num.mapInArrow(_comoment_function(cols, shift), CORR_SCHEMA), "chunk",
                          {"sums": array_sum, "lo": array_min, "hi": array_max})
    row = sketch.first()
    kk = k * k
    sums = np.asarray(row["sums"], dtype=np.float64)
    n, sa, qa, cab = (sums[i * kk:(i + 1) * kk].reshape(k, k) for i in range(4))
    lo = np.asarray(row["lo"], dtype=np.float64).reshape(k, k)
    hi = np.asarray(row["hi"], dtype=np.float64).reshape(k, k)
    out = []
    with np.errstate(divide="ignore", invalid="ignore"):
        var = qa - sa * sa / n
        cov = cab - sa * sa.T / n
        for i, a in enumerate(cols):
            for j, b in enumerate(cols):
                constant = lo[i, j] == hi[i, j] or lo[j, i] == hi[j, i]
                ok = n[i, j] >= 2 and not constant and var[i, j] > 0 and var[j, i] > 0
                value = float(np.clip(cov[i, j] / np.sqrt(var[i, j] * var[j, i]), -1.0, 1.0)) if ok else None
                out.append((a, b, value))
    return df.sparkSession.createDataFrame(out, "col_a string, col_b string, corr double")


# --- one-hot ----------------------------------------------------------------------------------------

@dataclass
class OneHotModel:
    """Sorted classes of one column.  Three or more classes give one indicator each; two classes give a
    single indicator for the later class; one class gives a single zero.  NULL and unseen values give zeros."""

    column: str
    classes: list[str] = field(default_factory=list)

    @property
    def width(self) -> int:
        return len(self.classes) if len(self.classes) >= 3 else 1

    def position(self) -> Column:
        """1-based class position of the row's value, 0 for NULL or an unseen value."""
        return F.coalesce(F.array_position(F.array(*[F.lit(v) for v in self.classes]), F.col(self.column)),
                          F.lit(0))

    def expression(self, position: Column | None = None) -> Column:
        """The indicator vector; pass a precomputed :meth:`position` column to look the value up once."""
        c = F.col(self.column)
        n = len(self.classes)
        if n <= 1:
            return F.array(F.lit(0.0))
        if n == 2:
            return F.array(F.when(c == F.lit(self.classes[1]), F.lit(1.0)).otherwise(F.lit(0.0)))
        pos = self.position() if position is None else position
        return F.array(*[F.when(pos == F.lit(k), F.lit(1.0)).otherwise(F.lit(0.0)) for k in range(1, n + 1)])


def fit_one_hot(df: DataFrame, column: str) -> OneHotModel:
    """Classes are the distinct non-NULL values as stored, in code-point order."""
    return fit_one_hots(df, [column])[0]


def fit_one_hots(df: DataFrame, columns: Sequence[str], most_classes: int = 10_000) -> list[OneHotModel]:
    """Vocabularies of several columns in one aggregate job (sets are merged map-side).

    A column with clearly more than ``most_classes`` values is refused before
    its values are gathered: its vectors would be as long.
    """
    sizes = df.agg(*[F.approx_count_distinct(c).alias(c) for c in columns]).first()
    if too_many := [f"{c} (about {sizes[c]})" for c in columns if sizes[c] > 1.2 * most_classes]:
        raise ValueError(f"more than {most_classes} values to encode as indicators: {', '.join(too_many)}")
    row = df.agg(*[F.collect_set(F.col(c)).alias(c) for c in columns]).first()
    return [OneHotModel(c, sorted(row[c])) for c in columns]


# --- embeddings ---------------------------------------------------------------------------------------

def embed_ids(column: str, dim: int = EMBED_DIM, seed: int = EMBED_SEED, scale: float = 0.05,
              name: str | None = None) -> Column:
    """A fixed pseudo-random vector in [-scale, scale) for each id of ``column``, never trained.

    Each entry hashes (seed, column name, id, position), so the same id gives
    the same vector everywhere and different columns give different vectors,
    with no lookup table and no limit on ids.
    """
    return F.array(*embedding(column, dim, seed, scale, name))


def embedding(column: str, dim: int = EMBED_DIM, seed: int = EMBED_SEED, scale: float = 0.05, name: str | None = None) -> list[Column]:
    """The entries of :func:`embed_ids`, each in a column of its own."""
    return [unit_hash(F.lit(seed), F.lit(name or column), F.col(column), F.lit(i)) * F.lit(2 * scale) - F.lit(scale) for i in range(dim)]


# --- assembly and scaling ---------------------------------------------------------------------------

@dataclass
class FeatureEncoder:
    """Fitted encoders for the feature vector: one-hot vocabularies and per-position minima and maxima."""

    one_hot: list[OneHotModel]
    lo: list[float] = field(default_factory=list)
    hi: list[float] = field(default_factory=list)

    @property
    def width(self) -> int:
        return len(NUMERIC_ORDER) + sum(m.width for m in self.one_hot) + EMBED_DIM * len(EMBED_COLUMNS)

    def assemble(self, loaded: DataFrame, out: str = "features") -> DataFrame:
        """Append the raw vector: 12 numeric inputs, one-hot blocks, then show, season and title embeddings.
        A NULL among the numeric inputs makes the whole vector NULL."""
        numeric = [F.col(c).cast("double") for c in NUMERIC_ORDER]
        any_null = reduce(lambda a, b: a | b, [c.isNull() for c in numeric])
        positions = {f"_pos{i}": m.position() for i, m in enumerate(self.one_hot)}
        vec = F.concat(F.array(*numeric),
                       *[m.expression(F.col(f"_pos{i}")) for i, m in enumerate(self.one_hot)],
                       *[embed_ids(c) for c in EMBED_COLUMNS])
        return (loaded.withColumns(positions)
                .withColumn(out, F.when(any_null, F.lit(None)).otherwise(vec))
                .drop(*positions))

    def scale(self, df: DataFrame, col: str = "features", out: str = "scaled") -> DataFrame:
        """(x - lo) / (hi - lo) per position, 0 where hi = lo."""
        lo = F.array(*[F.lit(float(v)) for v in self.lo])
        span = F.array(*[F.lit(float(h - v)) for v, h in zip(self.lo, self.hi)])
        return df.withColumn(out, F.transform(F.col(col), lambda x, i: F.when(
            span[i] == 0, F.lit(0.0)).otherwise((x - lo[i]) / span[i])))

    def inputs(self) -> Column:
        """What :meth:`matrix` makes a row's vector of: the numeric inputs, each class's position and the embeddings, in one array."""
        embedded = [x for c in EMBED_COLUMNS for x in embedding(c)]
        return F.array(*(F.col(c).cast("double") for c in NUMERIC_ORDER), *(m.position().cast("double") for m in self.one_hot), *embedded)

    def matrix(self, inputs: np.ndarray, scaled: bool = True) -> np.ndarray:
        """The vectors of many rows at once, equal to those of :meth:`assemble` and, if ``scaled``, :meth:`scale`."""
        n, k = len(NUMERIC_ORDER), len(self.one_hot)
        x = np.zeros((len(inputs), self.width))
        x[:, :n], x[:, self.width - EMBED_DIM * len(EMBED_COLUMNS):] = inputs[:, :n], inputs[:, n + k:]
        at = n
        for i, m in enumerate(self.one_hot):
            if len(m.classes) > 1:
                place = inputs[:, n + i].astype(np.int64) - (len(m.classes) - m.width) - 1
                held = np.flatnonzero(place >= 0)
                x[held, at + place[held]] = 1.0
            at += m.width
        if scaled:
            lo, span = np.array(self.lo, float), np.array(self.hi, float) - np.array(self.lo, float)
            x -= lo
            x /= np.where(span == 0, 1.0, span)
            x[:, span == 0] = 0.0
        return x

    def vectors(self, scaled: bool = True) -> Column:
        """The vector of each row, made for a batch of rows at once; NULL where a numeric input is."""
        @F.arrow_udf("array<double>")
        def made(inputs: pa.Array) -> pa.Array:
            known = inputs.flatten().is_valid().to_numpy(zero_copy_only=False).reshape(len(inputs), -1).all(axis=1)
            x = self.matrix(array_matrix(inputs, len(inputs))[known], scaled)
            ends = np.concatenate([[0], np.cumsum(known) * self.width]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends, mask=np.append(~known, False)), pa.array(x.ravel()))
        return made(self.inputs())

    def to_json(self) -> str:
        return json.dumps({"one_hot": [{"column": m.column, "classes": m.classes} for m in self.one_hot],
                           "lo": self.lo, "hi": self.hi})

    @classmethod
    def from_json(cls, text: str) -> "FeatureEncoder":
        d = json.loads(text)
        return cls([OneHotModel(m["column"], m["classes"]) for m in d["one_hot"]], d["lo"], d["hi"])


def has_vector() -> Column:
    """Whether a row has a feature vector."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in NUMERIC_ORDER])


def complete_rows(loaded: DataFrame) -> DataFrame:
    """The rows that have a feature vector: none of their numeric inputs is NULL."""
    return loaded.dropna(subset=NUMERIC_ORDER)


def fit_encoder(loaded: DataFrame, fit_rows: DataFrame | None = None) -> FeatureEncoder:
    """Fit vocabularies and ranges on ``fit_rows`` (default: all of ``loaded``)."""
    fit_rows = loaded if fit_rows is None else fit_rows
    encoder = FeatureEncoder(fit_one_hots(fit_rows, [c for c, _ in ONE_HOT_COLUMNS]))
    ranges = _input_ranges(complete_rows(fit_rows), encoder.one_hot)
    encoder.lo, encoder.hi = (list(side) for side in zip(*ranges))
    return encoder


def _input_ranges(rows: DataFrame, one_hot: list[OneHotModel]) -> list[tuple[float, float]]:
    """Minimum and maximum of every position of the vectors of ``rows``, without building them.

    Numeric inputs are aggregated as they are, indicators follow from the
    classes met, and embeddings are taken once per distinct id.
    """
    numbers = [F.col(c).cast("double") for c in NUMERIC_ORDER]
    seen = rows.agg(F.array(*map(F.min, numbers)).alias("lo"), F.array(*map(F.max, numbers)).alias("hi"),
                    *(F.collect_set(m.column).alias(f"met_{m.column}") for m in one_hot),
                    *(F.count_if(F.col(m.column).isNull()).alias(f"null_{m.column}") for m in one_hot)).first()
    ranges = [(lo or 0.0, hi or 0.0) for lo, hi in zip(seen["lo"], seen["hi"])]
    for m in one_hot:
        met, shown = set(seen[f"met_{m.column}"]), m.classes[-m.width:] if len(m.classes) > 1 else []
        ranges += [(float(met == {c} and not seen[f"null_{m.column}"]), float(c in met)) for c in shown] or [(0.0, 0.0)]
    places = reduce(DataFrame.unionByName, (
        rows.select(c).distinct().select(F.posexplode(embed_ids(c)).alias("at", "x")).withColumn("at", F.col("at") + i * EMBED_DIM)
        for i, c in enumerate(EMBED_COLUMNS)))
    found = {r["at"]: (r["lo"], r["hi"]) for r in places.groupBy("at").agg(F.min("x").alias("lo"), F.max("x").alias("hi")).collect()}
    return ranges + [found.get(i, (0.0, 0.0)) for i in range(EMBED_DIM * len(EMBED_COLUMNS))]


def one_hot_blocks(loaded: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    positions = {f"_pos{i}": m.position() for i, m in enumerate(encoder.one_hot)}
    return loaded.withColumns(positions).select(
        *KEY, *[m.expression(F.col(f"_pos{i}")).alias(out)
                for i, (m, (_, out)) in enumerate(zip(encoder.one_hot, ONE_HOT_COLUMNS))])


# --- split --------------------------------------------------------------------------------------------

def split_assignment(df: DataFrame, seed: int = SPLIT_SEED, test_size: float = 0.3,
                     validation_fraction: float = 0.1, out: str = "split") -> DataFrame:
    """'test' for 30%, then 'validation' for a tenth of the rest, else 'train'.

    The value is a hash of (seed, key) only, so membership never depends on
    partitioning or row order and identical rows share a split.
    """
    u = unit_hash(F.lit(seed), *[F.col(k) for k in KEY])
    validation_edge = test_size + (1.0 - test_size) * validation_fraction
    return df.withColumn(out, F.when(u < F.lit(test_size), F.lit("test"))
                         .when(u < F.lit(validation_edge), F.lit("validation")).otherwise(F.lit("train")))
