"""Document fingerprints: MinHash signatures that can be stored, compared, and joined on their LSH bands."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faturix.llm.arrays import binary_array
from faturix.llm.copy_groups import cluster_duplicates
from faturix.llm.minhash import MinHash
from faturix.llm.workers import map_texts

_BYTES_PER_MINHASH = 4


def fingerprint(text: Column | str, scheme: MinHash = MinHash()) -> Column:
    """Compute the MinHash signature of the full text, encoded as four bytes per permutation.

    The result depends only on the text and the scheme. Null, empty and blank texts have the same fingerprint.
    """

    def compute_signatures(texts):
        return binary_array(
            scheme.signatures(scheme.minima(*scheme.shingle_sets(texts)))
        )

    return map_texts(compute_signatures, text, "binary")


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of equal MinHash values in two fingerprints of the same scheme."""
    width = F.lit(_BYTES_PER_MINHASH)
    positions = F.sequence(F.lit(1), F.length(left), width)
    matches = F.filter(
        positions,
        lambda pos: F.substring(left, pos, width) == F.substring(right, pos, width),
    )
    return F.size(matches) * width / F.length(right)


def fingerprint_documents(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row, including duplicates and rows with a null id."""
    return docs.select("doc_id", fingerprint("text", scheme).alias("fingerprint"))


def cluster_documents(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` (the smallest id in its near-duplicate cluster) for each row.

    Fingerprints are joined on their LSH bands, and each match is verified by the Jaccard similarity of the
    full shingle sets. See :func:`faturix.llm.copy_groups.cluster_duplicates` for edge cases.
    """
    return cluster_duplicates(docs, scheme).select(
        "doc_id", F.col("component_id").alias("class_id")
    )
