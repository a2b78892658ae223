"""Expressions over dense arrays and MLlib's sparse vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.coalesce(F.abs(number) < float("inf"), F.lit(False))


def is_valid_vector(vector: Column, size: int) -> Column:
    """Check whether an array has exactly `size` elements, all finite."""
    return (F.array_size(vector) == size) & F.forall(vector, is_finite)


def is_nonzero_vector(vector: Column) -> Column:
    """Check whether an array has a nonzero element, which cosine similarity requires."""
    return F.exists(vector, lambda component: component != 0)


def unpack_vector(vector: Column) -> list[Column]:
    """Unpack an MLlib vector into Arrow-compatible `indices` and `values` arrays."""
    return [F.unwrap_udt(vector)[field].alias(field) for field in ("indices", "values")]


def sparse_entries(vector: Column) -> Column:
    """Return the stored entries of a sparse vector as an array of (index, value), without densifying it."""
    return F.arrays_zip(*unpack_vector(vector))


def inverse_document_frequency(doc_freq: Column, n_docs: int) -> Column:
    """Compute the smoothed IDF ln((N + 1) / (df + 1)), which is 0 for a term that appears in every document."""
    return F.log((n_docs + 1) / (doc_freq + 1))
