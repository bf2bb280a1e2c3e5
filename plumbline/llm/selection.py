"""Filter documents against a table of excluded ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plumbline.llm.sieve import KeyPrefilter
from plumbline.llm.staging import stored


def exclude_ids(docs: DataFrame, ids: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Return the rows whose id is not in the single column of ``ids``, using a null-safe anti join.

    ``ids`` can be arbitrarily large. Only rows that :class:`KeyPrefilter` flags as possible matches are shuffled.
    """
    id_type = docs.schema.toNullable()[doc_id].dataType
    excluded_ids = stored(
        ids.select(ids[0].cast(id_type).alias("id")).distinct(), "unwanted-ids"
    )
    prefilter = KeyPrefilter(excluded_ids)
    candidates = prefilter.possible(docs, col(doc_id))
    false_positives = candidates.join(
        excluded_ids, candidates[doc_id].eqNullSafe(excluded_ids.id), "left_anti"
    )
    return prefilter.impossible(docs, col(doc_id)).union(false_positives)
