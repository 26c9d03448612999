"""Deleting all dose records of people who asked for it, from stored bronze and silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.functions.json import envelope_elements, to_json_keep_nulls
from vaxlake.session import checkpoint_dir, configure
from vaxlake.sources.silver import read_silver, write_silver

PERSON = "paciente_id"
FILE = ["slice_day", "object_key"]


def store_files(files: DataFrame, path: str) -> None:
    """Write envelope files (slice_day, object_key, id), each in a folder of its own below its day.

    Only the files in ``files`` are replaced. Elements are written as JSON
    strings, so unreadable ones keep their text. Opening files takes longer than
    filling them, so they are dealt to all tasks, however few tasks read ``files``.
    """
    configure(files.sparkSession)
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (files.repartition(tasks, *FILE).select(F.col("slice_day").alias("date"), "object_key", to_json_keep_nulls(F.struct("id")).alias("value"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "gzip")
     .partitionBy("date", "object_key").text(path))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """The envelope files under ``path``: slice_day, object_key, id."""
    configure(spark)
    return (spark.read.schema("id array<string>, date date, object_key string").json(path)
            .select(F.col("date").alias("slice_day"), "object_key", "id"))


def person_of(hit: Column) -> Column:
    return F.from_json(hit, f"_source struct<{PERSON} string>")["_source"][PERSON]


def read_elements(ids: Column) -> Column:
    """Each element of an ``id`` list as its text and its hits: the text and the person of each.

    ``hits`` is NULL unless the element is a JSON object or an array of objects.
    Parsing is a transform of its own, since Spark would repeat it for every
    use of its result within one function.
    """
    parsed = F.transform(ids, lambda text: F.struct(text.alias("text"), envelope_elements(text).alias("hits")))
    is_object = lambda hit: F.coalesce(F.ltrim(hit).startswith("{"), F.lit(False))
    with_person = lambda hit: F.struct(hit.alias("text"), person_of(hit).alias(PERSON))
    return F.transform(parsed, lambda x: F.struct(
        x["text"].alias("text"), F.when(F.forall(x["hits"], is_object), F.transform(x["hits"], with_person)).alias("hits")))


def people_in_files(files: DataFrame, requests: DataFrame) -> DataFrame:
    """(slice_day, object_key, paciente_id) for every requested id of a hit, or that stands anywhere in an unreadable element.

    An id holds no quotation mark, so in a text it lies within one piece between
    two of them. The parts of a piece that are as long as some id are looked up
    by a join, which stays cheap for any number of requests.
    """
    lengths = [r[0] for r in requests.select(F.length(PERSON)).distinct().collect()]  # at most the longest id
    hits = F.col("element.hits")
    pieces = files.select(*FILE, F.explode(read_elements(F.col("id"))).alias("element")).select(
        *FILE, hits.isNotNull().alias("is_id"),
        F.explode(F.when(hits.isNotNull(), hits[PERSON]).otherwise(F.array_distinct(F.split("element.text", '"')))).alias("piece"))

    def parts(length: int) -> Column:
        starts = F.sequence(F.lit(1), F.length("piece") - length + 1)
        return F.when(F.length("piece") >= length, F.transform(starts, lambda start: F.substring("piece", start, length)))

    in_text = F.array_compact(F.array(*map(parts, lengths)).cast("array<array<string>>"))
    found = pieces.select(*FILE, F.explode(F.when(F.col("is_id"), F.array(F.array("piece"))).otherwise(in_text)).alias("parts"))
    return found.select(*FILE, F.explode("parts").alias(PERSON)).join(requests, PERSON, "left_semi").select(*FILE, PERSON)


def without_people(files: DataFrame, requests: DataFrame) -> DataFrame:
    """The files that lose something: their remaining ``id`` list, removed_hits, removed_unreadable, kept_hits.

    Kept hits stay equal as JSON, and elements that lose nothing keep their text.
    """
    # A file is one page, so the people in it are few.
    gone = people_in_files(files, requests).groupBy(*FILE).agg(F.collect_set(PERSON).alias("gone"))

    def remaining(element: Column) -> Column:
        text, hits = element["text"], element["hits"]
        kept = F.filter(hits, lambda hit: ~F.coalesce(F.array_contains("gone", hit[PERSON]), F.lit(False)))
        rest = (F.when(F.size(kept) == F.size(hits), text)
                .when(F.ltrim(text).startswith("["), F.concat(F.lit("["), F.array_join(kept["text"], ", "), F.lit("]"))))
        unreadable = text.isNotNull() & hits.isNull()
        return F.struct(F.when(unreadable, F.when(~F.exists("gone", lambda person: F.contains(text, person)), text)).otherwise(rest).alias("text"),
                        (F.coalesce(F.size(hits), F.lit(0)) - F.coalesce(F.size(kept), F.lit(0))).alias("removed"),
                        F.when(text.isNull(), 0).otherwise(F.coalesce(F.size(kept), F.lit(0))).alias("kept"),
                        unreadable.alias("unreadable"), text.isNull().alias("was_null"))

    left = files.join(gone, FILE).withColumn("rest", F.transform(read_elements(F.col("id")), remaining))
    total = lambda value: F.aggregate("rest", F.lit(0).cast("long"), lambda sum_, x: sum_ + value(x))
    return left.select(
        *FILE, F.transform(F.filter("rest", lambda x: x["was_null"] | x["text"].isNotNull()), lambda x: x["text"]).alias("id"),
        total(lambda x: x["removed"]).alias("removed_hits"),
        total(lambda x: (x["unreadable"] & x["text"].isNull()).cast("int")).alias("removed_unreadable"),
        total(lambda x: x["kept"]).alias("kept_hits"))


def erase_patients(requests: DataFrame, bronze_path: str, silver_path: str) -> DataFrame:
    """Delete the records of all ``requests`` (column paciente_id) from bronze files and the silver table.

    Only bronze files that lose something are written again. Returns one row
    for each: object_key, removed_hits, removed_unreadable, kept_hits. Silver
    is written last; should that fail, it can be built anew from bronze.
    Repeating the requests changes nothing.
    """
    spark = requests.sparkSession
    checkpoint_dir(spark)
    people = requests.select(PERSON).where(F.length(PERSON) > 0).distinct().checkpoint()
    changed = without_people(read_files(spark, bronze_path), people).checkpoint()
    store_files(changed, bronze_path)
    write_silver(read_silver(spark, silver_path).join(people, PERSON, "left_anti").checkpoint(), silver_path)
    return changed.select("object_key", "removed_hits", "removed_unreadable", "kept_hits")
