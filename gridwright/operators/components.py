"""Connected components of a graph of any size and diameter."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from gridwright.kernels.contraction import contract
from gridwright.plans.checkpoints import materialize, materialize_counted
from gridwright.plans.limits import task_rows
from gridwright.plans.skew import join_lookup

# A link is only two integers, so a task can hold more links than typical rows.
LINKS_PER_TASK_ROW = 8


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` (lowest node id) for an edge list of two bigint columns.

    Each task first contracts the links in its partition. This leaves a much smaller graph of local
    components that share a node, which is contracted recursively until it fits in one task.
    Representatives are chosen in hash order, so long chains also shrink by a steady fraction per round.
    """
    local_labels, fits_one_task = _contract_links(links, 0)
    if fits_one_task:
        return _label_in_single_partition(local_labels).withColumnRenamed(
            "label", "component"
        )
    labelled = materialize(_merge(local_labels, 1))
    component_ids = labelled.groupBy("label").agg(F.min("node").alias("component"))
    return join_lookup(labelled, component_ids, ["label"]).select("node", "component")


def with_component(
    df: DataFrame, node_column: str, links: DataFrame, output_column: str
) -> DataFrame:
    """Add the component of each row's node as ``output_column``. An isolated node is its own component."""
    labelled = join_lookup(
        df, connected_components(links).toDF(node_column, output_column), [node_column]
    )
    return labelled.withColumn(output_column, coalesce(output_column, node_column))


def _merge(local_labels: DataFrame, depth: int) -> DataFrame:
    """Reconcile the labels assigned by different tasks so that all nodes of a component share one label."""
    representative = min_by("label", xxhash64("label", lit(depth)))
    representatives = materialize(
        local_labels.groupBy("node").agg(representative.alias("leader"))
    )
    links = (
        local_labels.join(representatives, "node")
        .filter("label != leader")
        .select("label", "leader")
        .distinct()
    )
    labels, fits_one_task = _contract_links(links.repartition("label"), depth)
    merged = (
        _label_in_single_partition(labels)
        if fits_one_task
        else _merge(labels, depth + 1)
    ).toDF("leader", "label")
    return join_lookup(representatives, merged, ["leader"]).select(
        "node", coalesce("label", "leader").alias("label")
    )


def _contract_links(links: DataFrame, depth: int) -> tuple[DataFrame, bool]:
    """Contract each partition into star graphs. Return the ``node, label`` rows and whether they fit in one task."""
    local_labels, count = materialize_counted(_label_partitions(links, depth))
    return local_labels, count <= _links_per_task(links)


def _label_in_single_partition(local_labels: DataFrame) -> DataFrame:
    return _label_partitions(local_labels.coalesce(1), None)


def _label_partitions(links: DataFrame, seed: int | None) -> DataFrame:
    label_chunks = partial(contract, chunk_links=_links_per_task(links), seed=seed)
    return links.mapInArrow(label_chunks, "node bigint, label bigint")


def _links_per_task(links: DataFrame) -> int:
    return LINKS_PER_TASK_ROW * task_rows(links.sparkSession)
