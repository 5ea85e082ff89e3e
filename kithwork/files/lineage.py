"""DataFrame lineage utilities: input path discovery and content fingerprinting."""

import hashlib
import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SELF_CONTAINED_NODES = ("LocalRelation", "OneRowRelation", "Range")
# The JVM id is the only part of a canonicalized plan that differs between applications.
_JVM_ID = re.compile(r'"jvmId":"[^"]*"')


def get_input_paths(df: DataFrame) -> list[str] | None:
    """Return the paths a plan and its subqueries scan, or None for an opaque source like an RDD."""
    leaves = [
        leaf for leaf in _leaves(df) if leaf.nodeName() not in _SELF_CONTAINED_NODES
    ]
    if not all(map(_is_file_relation, leaves)):
        return None
    return [
        str(path)
        for leaf in leaves
        for path in _seq_to_list(leaf.relation().location().rootPaths())
    ]


def fingerprint(*inputs: DataFrame, parameters: object = None) -> str:
    """Return a digest of the data in ``inputs`` and the ``repr`` of ``parameters``.

    File-backed inputs are identified by their plan and file metadata (path, size and modification
    time) without scanning the data. All other inputs are scanned and hashed.
    """
    parts = [repr(parameters)]
    for df in inputs:
        if all(map(_is_file_relation, _leaves(df))):
            plan_json = df._jdf.queryExecution().analyzed().canonicalized().toJSON()
            files_df = df.sparkSession.read.format("binaryFile").load(df.inputFiles())
            parts += [_JVM_ID.sub("", plan_json), _hash_rows(files_df.drop("content"))]
        else:
            parts.append(_hash_rows(df))
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:24]


def _hash_rows(df: DataFrame) -> str:
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)")
    return str(df.select(F.sum(row_hash)).first()[0])


def _leaves(df: DataFrame) -> Iterator[JavaObject]:
    plan = df._jdf.queryExecution().analyzed()
    for subplan in (plan, *_seq_to_list(plan.subqueriesAll())):
        yield from _seq_to_list(subplan.collectLeaves())


def _is_file_relation(leaf: JavaObject) -> bool:
    is_relation = leaf.nodeName() == "LogicalRelation"
    return (
        is_relation and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )


def _seq_to_list(scala_seq: JavaObject) -> list[JavaObject]:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]
