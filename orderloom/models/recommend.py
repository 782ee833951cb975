"""Implicit-feedback recommendations (Hu et al., 2008) using MLlib's alternating least squares.

A score is the dot product of a user's and a product's latent factors. Product factors are
broadcast one block at a time, and each task emits only the top k products per user for that block.
Shuffle size therefore scales with purchases and recommendations, not with all scored pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.functions.clock import EPOCH, newest
from orderloom.operators.ordered import running_total
from orderloom.operators.picks import top_per_key
from orderloom.operators.skew import join_dimension
from orderloom.schemas import DOUBLE, INT, LONG, Table
from orderloom.session import get_rows_per_task, get_shuffle_partitions
from orderloom.sources.files import Written, read_files
from orderloom.sources.literals import create_literal_df
from orderloom.sources.scratch import materialize

HOLDOUT_PERIOD = timedelta(days=14)

RECOMMENDATIONS = Table.of(
    "advice", user_id=LONG, position=INT, product_id=LONG, score=DOUBLE
)

_ALS_PARAMS = {"rank": 16, "alpha": 5.0, "regParam": 0.5, "maxIter": 6, "seed": 0}
_SCORES_SCHEMA = Table.of("scored", user_id=LONG, product_id=LONG, score=DOUBLE).schema
_MAX_SCORES_PER_BATCH = 2**22


@dataclass(frozen=True)
class LatentFactorModel:
    """The distinct ``purchases``, and the learned ``features`` of each user and each product."""

    purchases: DataFrame
    users: Written
    products: Written

    @classmethod
    def learn(cls, purchases: Written) -> LatentFactorModel:
        rows = purchases.rows
        spark = purchases.rows.sparkSession
        id_cols = {"user_id": "user", "product_id": "item"}
        id_mappings = run_concurrently(
            spark, *[partial(_index_ids, purchases, *c) for c in id_cols.items()]
        )
        ratings = rows.withColumn("rating", F.lit(1.0))
        for key, id_mapping in zip(id_cols, id_mappings):
            ratings = join_dimension(ratings, id_mapping, [key], skew_of=rows)
        num_blocks = min(
            math.ceil(purchases.count / get_rows_per_task(spark)),
            get_shuffle_partitions(spark),
        )
        model = (
            ALS(implicitPrefs=True, **_ALS_PARAMS).setNumBlocks(num_blocks).fit(ratings)
        )

        def materialize_factors(id_mapping: DataFrame, factors: DataFrame) -> Written:
            key, index_col = id_mapping.columns
            factors_with_ids = id_mapping.join(
                factors.toDF(index_col, "features"), index_col
            )
            return materialize(factors_with_ids.select(key, "features"))

        factors = zip(id_mappings, (model.userFactors, model.itemFactors))
        return cls(
            rows,
            *run_concurrently(
                spark, *[partial(materialize_factors, *pair) for pair in factors]
            ),
        )

    def best_unbought(self, k: int, products_per_block: int = 2**18) -> DataFrame:
        """Return each user's top ``k`` unpurchased products, breaking ties by lowest product id."""
        num_blocks = math.ceil(self.products.count / products_per_block)
        paths = [
            self._best_of_block(block, num_blocks, k).location.path
            for block in range(num_blocks)
        ]
        scored = read_files(self.purchases.sparkSession, paths, _SCORES_SCHEMA)
        top_k = top_per_key(
            scored, ["user_id"], [F.desc("score"), F.asc("product_id")], k
        )
        return top_k.select(RECOMMENDATIONS.columns)

    def _best_of_block(self, block: int, num_blocks: int, k: int) -> Written:
        in_block = F.pmod(F.xxhash64("product_id"), F.lit(num_blocks)) == block
        products = self.products.rows.filter(in_block).toArrow().sort_by("product_id")
        products_bc = self.purchases.sparkSession.sparkContext.broadcast(products)
        batch_size = max(_MAX_SCORES_PER_BATCH // max(products.num_rows, 1), 1)
        rank = _ALS_PARAMS["rank"]

        def to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
            return pc.list_flatten(rows["features"]).to_numpy().reshape(-1, rank)

        def select_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids = products_bc.value["product_id"].to_numpy()
            factors = to_matrix(products_bc.value).astype(float)
            for users in (
                b[i : i + batch_size]
                for b in batches
                for i in range(0, b.num_rows, batch_size)
            ):
                scores = to_matrix(users) @ factors.T
                row_idx = np.arange(users.num_rows)
                buyer_idx = np.repeat(
                    row_idx, users["bought"].value_lengths().fill_null(0)
                )
                scores[buyer_idx, ids.searchsorted(users["bought"].flatten())] = -np.inf
                for _ in range(min(k, len(ids))):
                    top_idx = row_idx, scores.argmax(axis=1)
                    candidates = {
                        "user_id": users["user_id"],
                        "product_id": ids[top_idx[1]],
                    }
                    is_unpurchased = scores[top_idx] > -np.inf
                    yield pa.record_batch(
                        {**candidates, "score": scores[top_idx]}
                    ).filter(is_unpurchased)
                    scores[top_idx] = -np.inf

        user_purchases = self.purchases.filter(in_block).groupBy("user_id")
        user_purchases = user_purchases.agg(
            F.collect_list("product_id").alias("bought")
        )
        users = self.users.rows.join(user_purchases, "user_id", "left")
        result = materialize(users.mapInArrow(select_top_k, _SCORES_SCHEMA))
        products_bc.destroy()
        return result


def recommend(orders: DataFrame, k: int = 5) -> DataFrame:
    """Return each user's ``k`` highest-scoring products, excluding those already purchased."""
    purchases = materialize(orders.select("user_id", "product_id").dropna().distinct())
    if not purchases.count:
        return create_literal_df(orders.sparkSession, RECOMMENDATIONS.schema)
    return LatentFactorModel.learn(purchases).best_unbought(k)


def recommend_before_holdout(
    mart: DataFrame, holdout_period: timedelta = HOLDOUT_PERIOD
) -> DataFrame:
    """Generate recommendations, reserving the mart's final ``holdout_period`` for evaluation."""
    cutoff = (newest(mart, "created_at") or EPOCH) - holdout_period
    return recommend(mart.filter(F.col("created_at") <= cutoff))


def _index_ids(purchases: Written, key: str, number: str) -> DataFrame:
    """Map each id to a sequential index, since MLlib accepts only 32-bit ids."""
    num_buckets = math.ceil(
        purchases.count / get_rows_per_task(purchases.rows.sparkSession)
    )
    ids = purchases.rows.select(key).distinct()
    bucket = F.pmod(F.xxhash64(key), F.lit(num_buckets))
    indexed = running_total(ids, number, F.lit(1), bucket, [key])
    return materialize(indexed.select(key, F.col(number).cast(INT))).rows
