"""Endpoints folded into templates, so that pages of one kind are counted together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.sources.workspace import read_back

#: A place in a path is variable if it takes more values than this ...
MAX_VALUES = 50
#: ... and a value is folded there if fewer than one in so many rows have it.
RARE = 20
COUNTS = ("endpoints", "requests", "not_found")


def endpoint_templates(requests: DataFrame, max_values: int = MAX_VALUES, rare: int = RARE) -> DataFrame:
    """Requests per endpoint template: ``template, endpoints, requests, not_found``.

    Paths (endpoints up to the first ``?``) form a prefix tree, which is folded from
    the root down. Where more than ``max_values`` different segments follow the same
    template, each that fewer than one in ``rare`` rows have becomes ``*``. Empty
    segments stay and don't count.

    Every step handles one level of the tree. Paths that can't be folded any further
    leave it: those that ended, and those below a template with few paths. So the
    number of steps is the depth down to which the tree is wide, not the longest path.
    """
    endpoints = requests.groupBy("endpoint").agg(
        F.lit(1).cast("bigint").alias("endpoints"),
        F.count("*").alias("requests"),
        F.count(F.when(F.col("status") == 404, 1)).alias("not_found"),
    )
    # "rest" is the path below the template, with a slash before every segment.
    rest = F.concat(F.lit("/"), F.substring_index("endpoint", "?", 1))
    open_paths, done = endpoints.select(F.lit("").alias("template"), rest.alias("rest"), *COUNTS), []
    while True:
        open_paths = read_back(_merged(open_paths, "template", "rest"), "open-paths")
        many = open_paths.groupBy("template").count().where(F.col("count") > max_values)
        # Read back, as in _fold: most paths share few templates, and a small table is
        # sent to all tasks instead of gathering the rows of a template in one.
        many = read_back(many.select("template", F.lit(True).alias("wide")), "wide-templates")
        sized = open_paths.join(many, "template", "left").fillna(False, ["wide"])
        done.append(sized.where("NOT wide OR rest = ''").select(F.concat("template", "rest").alias("template"), *COUNTS))
        wide = sized.where("wide AND rest != ''")
        if wide.isEmpty():
            break
        open_paths = _fold(wide, max_values, rare)
    folded = done[0]
    for part in done[1:]:
        folded = folded.union(part)
    # The slash before the first segment was added above.
    return _merged(folded.withColumn("template", F.substring("template", 2, 2**31 - 1)), "template")


def _merged(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in COUNTS))


def _fold(paths: DataFrame, max_values: int, rare: int) -> DataFrame:
    """Move the next segment of each path to its template, folded where it varies."""
    segment = F.substring_index(F.substring("rest", 2, 2**31 - 1), "/", 1)
    below = F.substring("rest", F.length("segment") + 2, F.length("rest"))
    paths = paths.withColumn("segment", segment).withColumn("rest", below)
    values = paths.where("segment != ''").groupBy("template", "segment").agg(F.sum("requests").alias("rows"))
    places = values.groupBy("template").agg(F.count("*").alias("values"), F.sum("rows").alias("total"))
    variable = read_back(places.where(F.col("values") > max_values), "variable-places")
    # At most ``rare`` values of a variable place are frequent enough to stay.
    often = values.join(variable, "template").where(F.col("rows") * rare >= F.col("total"))
    often = often.groupBy("template").agg(F.collect_set("segment").alias("often"))
    kept = variable.select("template").join(often, "template", "left")
    none = F.array().cast("array<string>")
    kept = read_back(kept.select("template", F.coalesce("often", none).alias("often")), "frequent-segments")
    fold = F.col("often").isNotNull() & (F.col("segment") != "") & ~F.array_contains("often", F.col("segment"))
    name = F.when(fold, F.lit("*")).otherwise(F.col("segment"))
    return paths.join(kept, "template", "left").select(F.concat("template", F.lit("/"), name).alias("template"), "rest", *COUNTS)
