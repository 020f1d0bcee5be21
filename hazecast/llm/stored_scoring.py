"""Compute exact cross-entropies under character models that are too large to broadcast, without shuffling any text.

A few n-grams make up most of any text, so most positions are scored map-side by broadcasting each model's frequent
n-grams. The partial sums and unscored positions are materialized per block of texts. The missing hashes are then
joined to the weights table, once per bundle of blocks, to complete the sums.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, shiftleft, spark_partition_id

from hazecast.llm.batches import matrix_to_lists, releasing_memory, slice_by_bytes
from hazecast.llm.kneser_ney import (
    CharacterModel,
    Grams,
    SortedTable,
    StoredModel,
    character_ngrams,
    known_hashes,
    build_models,
    required_hashes,
    total_bits,
)
from hazecast.models.shipping import broadcast, register_pickle_by_value
from hazecast.sources.workspace import Writer

register_pickle_by_value(__name__)

_BUNDLE_BYTES = 64 << 20
_BLOCKS_SCHEMA = """
    keys ARRAY<BINARY>, bits ARRAY<DOUBLE>, n_symbols ARRAY<BIGINT>, hashes ARRAY<BIGINT>,
    rest ARRAY<STRUCT<distinct BINARY, gram_at BINARY, text_at BINARY>>, number BIGINT"""


def stored_cross_entropies(
    models: Sequence[StoredModel],
    texts: DataFrame,
    order: int,
    block_bytes: int,
    writer: Writer,
) -> DataFrame:
    """Return `key`, `n_symbols` and per-model `entropies` for each row of a binary `key` and a non-null `text`."""
    corpora = [model.corpus for model in models]
    alphabet_size = models[0].alphabet_size
    partial_models = [model.frequent for model in models]
    # Safe to broadcast: the frequent n-grams were collected with a size limit.
    models_bc, known_bc = (
        broadcast(texts.sparkSession, value)
        for value in (partial_models, known_hashes(partial_models))
    )

    @releasing_memory
    def score_frequent_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_bytes = 0
        for block in (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["text"], block_bytes)
        ):
            sums = _partial_sums(
                block["text"].to_pylist(), models_bc.value, known_bc.value, order
            )
            row = pa.record_batch({"keys": [block["key"].to_pylist()]} | sums)
            yield row.append_column("number", pa.array([n_bytes // _BUNDLE_BYTES]))
            n_bytes += row.nbytes

    def finalize_bundle(bundle: pa.Table, weights: pa.Table) -> pa.Table:
        merged_models = list(
            map(
                CharacterModel.joined_with,
                models_bc.value,
                build_models(weights, corpora, alphabet_size),
            )
        )
        rows = zip(*(bundle[name] for name in ("keys", "bits", "n_symbols", "rest")))
        return pa.concat_tables(
            _finalize_entropies(merged_models, order, *(field.values for field in row))
            for row in rows
        )

    bundle_id = shiftleft(spark_partition_id().cast("long"), 32) + col("number")
    blocks = writer(
        texts.mapInArrow(score_frequent_ngrams, _BLOCKS_SCHEMA).withColumn(
            "bundle", bundle_id
        )
    )
    # Hashes are deduplicated per bundle and exclude frequent n-grams, which avoids join skew.
    lookup_keys = blocks.select("bundle", explode("hashes").alias("hash")).distinct()
    weights = lookup_keys.hint("merge").join(
        models[0].weights.where(col("corpus").isin(corpora)), "hash"
    )
    cogrouped = (
        blocks.drop("hashes")
        .groupBy("bundle")
        .cogroup(weights.withColumnRenamed("bundle", "to").groupBy("to"))
    )
    return cogrouped.applyInArrow(
        finalize_bundle, "key BINARY, n_symbols BIGINT, entropies ARRAY<DOUBLE>"
    )


def _partial_sums(
    texts: list[str], models: Sequence[CharacterModel], known: SortedTable, order: int
) -> dict:
    """Return a block's sums over positions needing only known hashes, the unscored `rest` and its missing `hashes`."""
    bits = np.zeros((len(texts), len(models)))
    n_symbols = np.zeros(len(texts), np.int64)
    missing_hashes = [np.empty(0, np.uint64)]
    unscored = []
    for ngrams in character_ngrams(texts, order):
        hashes = required_hashes(ngrams.distinct)
        is_known = known.get(hashes.ravel(), False).reshape(hashes.shape)
        is_frequent = is_known.all(axis=1)
        chunk_bits, chunk_symbols = total_bits(
            models, [ngrams.only(is_frequent)], len(texts)
        )
        bits += chunk_bits
        n_symbols += chunk_symbols
        missing_hashes.append(hashes[~is_known])
        unscored.append(tuple(field.tobytes() for field in ngrams.only(~is_frequent)))
    return {
        "bits": [bits.ravel()],
        "n_symbols": [n_symbols],
        "hashes": [np.unique(np.concatenate(missing_hashes)).view(np.int64)],
        "rest": pa.array(
            [unscored], pa.list_(pa.struct(dict.fromkeys(Grams._fields, pa.binary())))
        ),
    }


def _finalize_entropies(
    models: Sequence[CharacterModel],
    order: int,
    keys: pa.Array,
    bits: pa.Array,
    n_symbols: pa.Array,
    unscored: pa.Array,
) -> pa.Table:
    def deserialize(distinct: bytes, gram_at: bytes, text_at: bytes) -> Grams:
        indices = (np.frombuffer(field, np.int32) for field in (gram_at, text_at))
        return Grams(np.frombuffer(distinct, np.uint32).reshape(-1, order), *indices)

    extra_bits, extra_symbols = total_bits(
        models, (deserialize(**chunk) for chunk in unscored.to_pylist()), len(keys)
    )
    total_symbols = n_symbols.to_numpy() + extra_symbols
    entropies = (bits.to_numpy().reshape(extra_bits.shape) + extra_bits) / np.maximum(
        total_symbols, 1
    )[:, None]
    return pa.table(
        {
            "key": keys,
            "n_symbols": total_symbols,
            "entropies": matrix_to_lists(entropies),
        }
    )
