"""Group near-duplicate documents by an exact Jaccard join of their word shingles.

Two sets link when they share at least SIMILAR percent of their union. The
shingles of a set are ordered from those with a rare word to those of frequent
words only; linked sets then share one of their first shingles, and an index
of these lists all pairs that can link. Two kinds of set relations keep the
lists short:

- Sets in one list are first compared with the list's head alone. What links
  to the head is in its group, so pairs inside a group are answered by the
  head's answers and never looked at. Sets left out are then compared with a
  few members of the head's group, and only what is still apart with all.
- Of the other pairs, those whose positions in the list leave too few common
  shingles are skipped, as are those that an earlier list holds and those whose
  bitmaps differ too much.

Equal sets count once, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from vatbook.llm.word_tables import FrequentWords, count_words, frequent_words, lower_words
from vatbook.llm.words import Chunk, mix, text_chunks
from vatbook.operators.graphs import connected_components
from vatbook.session import number_rows, work_path

WIDTH = 5
SIMILAR = 75
FREQUENT_WORDS = 1 << 18
BROADCAST_ROWS = 1 << 20
PARTNERS = 4
EARLIER = 6
GAIN = 0.01


def ordered_shingles(chunk: Chunk, frequent: FrequentWords, width: int = WIDTH) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; those whose words are all frequent come last.

    A text of fewer words has its whole word sequence as its only shingle.
    """
    words, hashes = lower_words(chunk)
    place = frequent.find(hashes)
    level = np.where(place >= 0, np.log2(np.append(frequent.n, 1))[place] + 1, 0).astype(np.uint64)
    rolled = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    rarest = np.full(len(rolled), 63, np.uint64)
    for i in range(width):
        rolled = mix(rolled + hashes[i:i + len(rolled)])
        rarest = np.minimum(rarest, level[i:i + len(rolled)])
    rolled = (rarest << np.uint64(58)) | (rolled >> np.uint64(6))
    for first, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - first >= width:
            yield np.unique(rolled[first:end - width + 1])
        else:
            whole = np.full(min(1, end - first), end - first, np.uint64)
            for value in hashes[first:end]:
                whole = mix(whole + value)
            yield whole >> np.uint64(6)


def bitmap(shingles: np.ndarray) -> bytes:
    """One bit for each shingle, in a map of four to eight times as many bits."""
    bits = np.zeros(max(8, 1 << (4 * len(shingles)).bit_length()), bool)
    bits[(shingles % np.uint64(len(bits))).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def most_common(n_a: int, bits_a: bytes, n_b: int, bits_b: bytes) -> int:
    """Upper bound of the number of common shingles: a bit that only one set has is a shingle of its own."""
    a, b = np.frombuffer(bits_a, np.uint8), np.frombuffer(bits_b, np.uint8)
    while len(a) != len(b):
        if len(a) > len(b):
            a = a[:len(a) // 2] | a[len(a) // 2:]
        else:
            b = b[:len(b) // 2] | b[len(b) // 2:]
    return min(n_a - int(np.bitwise_count(a & ~b).sum()), n_b - int(np.bitwise_count(b & ~a).sum()))


def _describe_sets(documents: DataFrame, text: str, frequent: FrequentWords) -> DataFrame:
    """Row, size and key of every document's set; with a set's first document in a task, its prefix and bitmap."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            at = batch.schema.get_field_index(text)
            for chunk in text_chunks(batch.column(at)):
                sizes, keys, prefixes, bitmaps = [], [], [], []
                for shingles in ordered_shingles(chunk, shared.value):
                    n = len(shingles)
                    key = int(mix(np.array([mix(shingles).sum() + np.uint64(n)], np.uint64)).view(np.int64)[0]) if n else None
                    new = n > 0 and key not in seen
                    if new:
                        seen.add(key)
                    sizes.append(n)
                    keys.append(key)
                    prefixes.append(shingles[:n - -(-SIMILAR * n // 100) + 1].view(np.int64) if new else None)
                    bitmaps.append(bitmap(shingles) if new else None)
                if len(seen) > 1_000_000:
                    seen.clear()
                kept = batch.slice(chunk.first_row, len(chunk)).remove_column(at)
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                     pa.array(prefixes, pa.list_(pa.int64())), pa.array(bitmaps, pa.binary())],
                    [*kept.schema.names, "n_shingles", "_set", "_prefix", "_bits"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != text)
    return documents.mapInArrow(describe, f"{schema}, n_shingles long, _set long, _prefix array<long>, _bits binary")


def _members(texts: DataFrame, wanted: DataFrame, frequent: FrequentWords) -> DataFrame:
    """Set key and all shingles of the wanted rows (_row, _set) of texts (_row, _text)."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("_text")):
                sets = [s.view(np.int64) for s in ordered_shingles(chunk, shared.value)]
                yield pa.RecordBatch.from_arrays([batch.column("_set").slice(chunk.first_row, len(chunk)),
                                                  pa.array(sets, pa.list_(pa.int64()))], ["set", "members"])

    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    return texts.join(wanted, "_row").select("_set", "_text").mapInArrow(members, "set long, members array<long>")


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose bitmaps allow enough common shingles."""
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("n_a", "bits_a", "n_b", "bits_b")]
        keep = [(100 + SIMILAR) * most_common(*row) >= SIMILAR * (row[0] + row[2]) for row in zip(*columns)]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _can_be_first(n_a: Column, at_a: Column, n_b: Column, at_b: Column) -> Column:
    """Whether a shingle at these places of two sets leaves enough others after it to be the first common one of linked sets."""
    least_common = F.ceil(SIMILAR * (n_a + n_b) / (100 + SIMILAR))
    return (at_a <= n_a - least_common) & (at_b <= n_b - least_common)


def _group_rows(documents: DataFrame, text: str) -> DataFrame:
    """The numbered documents (_row) without their text, with n_shingles and _group, null without shingles."""
    spark = documents.sparkSession
    path = work_path(spark, "near_duplicates")
    count_words(documents.select(text)).write.parquet(f"{path}/words", compression="zstd")
    frequent = frequent_words(spark.read.parquet(f"{path}/words"), FREQUENT_WORDS)
    _describe_sets(documents, text, frequent).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")
    kept = sets.where("_prefix is not null")

    # Both uses of the index read the same columns, so Spark deals it out by shingle only once.
    index = (kept.select(F.col("_set").alias("set"), F.col("n_shingles").alias("n"), F.posexplode("_prefix").alias("at", "shingle"))
             .select("shingle", "set", (F.shiftleft("n", 32) + F.col("at")).alias("place")).repartition("shingle"))
    heads = (index.groupBy("shingle").agg(F.min("set").alias("head"), F.max("set").alias("other"), F.min_by("place", "set").alias("head_place"))
             .where("head < other").select("shingle", "head", "head_place"))
    size, at = (lambda place: F.shiftright(place, 32).cast("int")), (lambda place: F.col(place).bitwiseAND((1 << 32) - 1).cast("int"))
    # A set that links to the head of the list of their first common shingle is near it there, so no other pairs are compared.
    near = _can_be_first(size("place"), at("place"), size("head_place"), at("head_place"))
    lists = index.join(heads, "shingle").distinct().withColumns({"n": size("place"), "at": at("place"), "near": near})
    lists.drop("place", "head_place").write.parquet(f"{path}/lists")
    lists = spark.read.parquet(f"{path}/lists")

    bitmaps = kept.groupBy(F.col("_set").alias("set")).agg(
        F.first("n_shingles").alias("n"), F.first("_bits").alias("bits"), F.min("_row").alias("_row"))
    bitmaps = bitmaps.join(lists.select("set").distinct(), "set", "left_semi")
    bitmaps.write.parquet(f"{path}/bitmaps")
    bitmaps = spark.read.parquet(f"{path}/bitmaps")
    side = lambda table, name: table.select(*(F.col(c).alias(name if c == "set" else f"{c}_{name}") for c in table.columns))

    def possible(pairs: DataFrame, name: str) -> DataFrame:
        maps = bitmaps.drop("_row")
        pairs = pairs.distinct().join(side(maps, "b"), "b").join(side(maps, "a"), "a")
        pairs.mapInArrow(_possible, "a long, b long").write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("_set")).distinct()
        bitmaps.select(F.col("set").alias("_set"), "_row").join(wanted, "_set", "left_semi").write.parquet(f"{path}/{name}_rows")
        wanted = spark.read.parquet(f"{path}/{name}_rows")
        _members(documents.select("_row", F.col(text).alias("_text")), wanted, frequent).write.parquet(f"{path}/{name}_members")
        members = spark.read.parquet(f"{path}/{name}_members")
        common = F.size(F.array_intersect("members_a", "members_b"))
        pairs = pairs.join(side(members, "a"), "a").join(side(members, "b"), "b").where(
            (100 + SIMILAR) * common >= SIMILAR * (F.size("members_a") + F.size("members_b"))).select("a", "b")
        pairs.write.parquet(f"{path}/{name}_links")
        return spark.read.parquet(f"{path}/{name}_links")

    def with_groups(lists: DataFrame, groups: DataFrame, name: str) -> DataFrame:
        """The lists that have a set apart from its head's group, without their heads; groups only grow, so others are done."""
        grouped = (lists.where("set != head").select("shingle", "set", "head", "n", "at").join(groups.toDF("set", "group"), "set", "left")
                   .join(groups.toDF("head", "head_group"), "head", "left")
                   .withColumn("group", F.coalesce("group", "set"))
                   .withColumn("apart", F.col("group") != F.coalesce("head_group", "head")).drop("head_group"))
        some = F.max("apart").over(Window.partitionBy("shingle"))
        grouped.withColumn("some", some).where("some").drop("some").write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    links = linked(possible(lists.where("near and set != head").select(F.col("head").alias("a"), F.col("set").alias("b")), "heads"), "heads")
    groups = connected_components(links)
    turn, gain = 0, True
    while gain:
        # Sets that their heads left out meet a few members of the heads' groups, as long as that pays.
        lists, draw = with_groups(lists, groups, f"apart{turn}"), F.xxhash64("shingle", "set")
        members = lists.where("not apart").groupBy("shingle").agg(F.min_by("set", draw).alias("a"))
        order = Window.partitionBy("b").orderBy(F.xxhash64("a", F.lit(turn)))
        tried = (lists.where("apart").select("shingle", F.col("set").alias("b")).join(members, "shingle")
                 .select("a", "b").withColumn("nth", F.dense_rank().over(order)).where(F.col("nth") <= PARTNERS))
        more = linked(possible(tried.select("a", "b"), f"members{turn}"), f"members{turn}")
        found = more.count()
        turn, gain = turn + 1, found > GAIN * bitmaps.count()
        if found:
            groups = connected_components(groups.toDF("a", "b").unionAll(more))
    # What is still apart meets the other groups of its lists, each pair at its first common shingle: where two sets
    # have one of the last EARLIER shingles in common, the pair has been listed there.
    grouped = with_groups(lists, groups, "apart") if found else lists
    before = Window.partitionBy("set").orderBy("at").rowsBetween(-EARLIER, -1)
    grouped = grouped.select("shingle", "set", "n", "at", "group", "apart", F.collect_list("shingle").over(before).alias("earlier"))
    rest = side(grouped.where("apart"), "a").join(side(grouped, "b"), (F.col("shingle_a") == F.col("shingle_b"))
                      & (F.col("group_a") != F.col("group_b")) & (~F.col("apart_b") | (F.col("a") < F.col("b")))
                      & _can_be_first(*(F.col(c) for c in ("n_a", "at_a", "n_b", "at_b")))
                      & ~F.arrays_overlap("earlier_a", "earlier_b"))
    more = linked(possible(rest.select("a", "b"), "rest"), "rest")
    if not more.isEmpty():
        groups = connected_components(groups.toDF("a", "b").unionAll(more))

    labelled = sets.drop("_prefix", "_bits").join(groups.toDF("_set", "_group"), "_set", "left")
    return labelled.withColumn("_group", F.coalesce("_group", "_set")).drop("_set")


def rows_in_files(table: DataFrame) -> bool:
    """Whether the table's rows can be named by their place in files; only for tables as read, not for joined ones."""
    try:
        table.select("_metadata.row_index")
    except AnalysisException:
        return False
    return True


def _identified(documents: DataFrame, in_files: bool) -> DataFrame:
    """The documents with columns c0, c1, ... and _row, which names the same row in every later job."""
    names = [f"c{i}" for i in range(len(documents.columns))]
    if not in_files:
        return number_rows(documents.toDF(*names), work_path(documents.sparkSession, "near_duplicate_rows"))
    row = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    return documents.select("*", row).toDF(*names, "_row")


def group_near_duplicates(documents: DataFrame, *, text: str = "text", key: str = "doc_id", in_files: bool = False) -> DataFrame:
    """The documents without their text, with n_shingles and component_id.

    component_id is the smallest key that links reach, the document's own
    included. Texts without words, null ones too, have no shingles and link to
    nothing. Repeated rows are kept and link to each other; a null key never
    names a group that has another one. Columns named n_shingles or
    component_id are replaced.

    Rows must be told apart in several jobs. Those of a table as Parquet files
    hold it (in_files) are named by file and place; others are numbered in a
    written copy of the table.
    """
    documents = documents.drop("n_shingles", "component_id")
    names = {name: f"c{i}" for i, name in enumerate(documents.columns)}
    labelled = _group_rows(_identified(documents, in_files), names[text])
    least = labelled.where("_group is not null").groupBy("_group").agg(F.min(names[key]).alias("least"))
    return labelled.join(least, "_group", "left").select(
        *(F.col(c).alias(name) for name, c in names.items() if name != text), "n_shingles",
        F.coalesce("least", names[key]).alias("component_id"))


def drop_near_duplicates(documents: DataFrame, *, text: str = "text", key: str = "doc_id", in_files: bool = False) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest key, and all texts without words.

    in_files is as for group_near_duplicates.
    """
    names = {name: f"c{i}" for i, name in enumerate(documents.columns)}
    rows, path = _identified(documents, in_files), work_path(documents.sparkSession, "near_duplicate_groups")
    _group_rows(rows.select("_row", names[key], names[text]), names[text]).write.parquet(path)
    groups = documents.sparkSession.read.parquet(path)
    first = groups.where("_group is not null").groupBy("_group").agg(
        F.min(F.struct(F.col(names[key]).isNull().alias("last"), F.col(names[key]).alias("key"), "_row")).alias("first"))
    kept = first.select("first._row").unionAll(groups.where("_group is null").select("_row"))
    return rows.join(kept, "_row", "left_semi").drop("_row").toDF(*documents.columns)


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return group_near_duplicates(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"), in_files=True)
