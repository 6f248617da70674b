"""Mining a crawled corpus of repository files: paths, markdown, notebooks,
imports and data-file names.

Every step is a column expression or an explode over a ``(path, content)``
table; notebooks are parsed once with Spark's JSON VARIANT functions and
their source lines exploded, so nothing leaves the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import ENGLISH_STOP_WORDS, words
from kestrel.operators.common import broadcast_if_small, rounded, top_k

WANTED_EXTENSIONS = ("md", "ipynb", "py", "sh")
SKIPPED_DIRECTORIES = (".ipynb_checkpoints", "node_modules")
# Quoted data-file names: a quote (' " or |), optional-backslash name
# characters, a dot, a 2-5 character extension and a closing quote; case is
# ignored.  The repeat is possessive: it cannot match the dot that follows,
# so the matches are those of the plain pattern, without backtracking.
DATA_FILE_PATTERN = r"""(?i)["|'](\\?[a-z0-9_])*+\.[a-z0-9_]{2,5}["|']"""
# Stems of data-file names that name a role rather than a topic.
GENERIC_STEMS = ("train", "test", "submission", "font", "int")


def split_path(path: str | Column = "path") -> dict[str, Column]:
    """owner, repo_name and file_name (the rest re-joined with '/')."""
    parts = F.split(F.col(path) if isinstance(path, str) else path, "/", -1)
    return {
        "_parts": parts,
        "owner": F.get(parts, 0),
        "repo_name": F.get(parts, 1),
        "file_name": F.array_join(F.slice(parts, 3, F.greatest(F.size(parts) - 2, F.lit(1))), "/"),
    }


def with_path_parts(files: DataFrame) -> DataFrame:
    cols = split_path("path")
    return files.withColumns(cols)


def extension(name: str | Column) -> Column:
    """Text after the last '.' of the last path part; NULL without a dot."""
    last = F.substring_index(F.col(name) if isinstance(name, str) else name, "/", -1)
    return F.when(last.contains("."), F.substring_index(last, ".", -1))


def is_wanted(path: str | Column, wanted: Sequence[str] = WANTED_EXTENSIONS,
              skipped: Sequence[str] = SKIPPED_DIRECTORIES) -> Column:
    """Whether a path has a wanted extension and lies outside tool folders."""
    parts = F.split(F.col(path) if isinstance(path, str) else path, "/", -1)
    dirs = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(1)))
    outside = ~F.arrays_overlap(dirs, F.array(*[F.lit(d) for d in skipped]))
    return F.coalesce(extension(path).isin(*wanted) & outside, F.lit(False))


def corpus_files(files: DataFrame, wanted: Sequence[str] = WANTED_EXTENSIONS,
                 skipped: Sequence[str] = SKIPPED_DIRECTORIES) -> DataFrame:
    """(path, owner, repo_name, file_name, extension, content) of every wanted file inside a repository.

    Rows that share a path are equal and count once.  Unwanted files and failed
    fetches are left out before those rows meet, and the parts of the path are
    cut afterwards, so that a later filter on them is applied first as well:
    contents that nobody reads are never sent anywhere.
    """
    in_repository = F.size(F.split("path", "/", -1)) >= 3
    fetched = F.col("fetch_error").isNull() & F.col("content").isNotNull()
    once = (files.filter(in_repository & is_wanted("path", wanted, skipped) & fetched)
            .select("path", "content").dropDuplicates(["path"]))
    return (with_path_parts(once).withColumn("extension", extension("path"))
            .select("path", "owner", "repo_name", "file_name", "extension", "content"))


def rejected_files(files: DataFrame, wanted: Sequence[str] = WANTED_EXTENSIONS,
                   skipped: Sequence[str] = SKIPPED_DIRECTORIES) -> DataFrame:
    """(path, fetched_at, error, reason): files outside any repository, and wanted files that were not fetched."""
    reason = (F.when(F.size(F.split("path", "/", -1)) < 3, "short path")
              .when(is_wanted("path", wanted, skipped) & (F.col("fetch_error").isNotNull() | F.col("content").isNull()),
                    "failed fetch"))
    return (files.select("path", "fetched_at", F.coalesce("fetch_error", reason).alias("error"), reason.alias("reason"))
            .filter("reason IS NOT NULL").dropDuplicates(["path"]))


def files_per_owner(corpus: DataFrame) -> DataFrame:
    return (corpus.groupBy("owner")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count_if(F.col("extension") == "ipynb").alias("notebooks"),
                 F.count_distinct("repo_name").alias("repositories")))


def drop_large_owners(corpus: DataFrame, threshold: int = 100) -> DataFrame:
    """Rows of owners with fewer than ``threshold`` files.

    Files are counted per owner with a partial aggregate (a hot owner is
    one row per task before the shuffle) and the kept owners are joined
    back with a semi-join.
    """
    small = (corpus.groupBy("owner").agg(F.count(F.lit(1)).alias("_n"))
             .filter(F.col("_n") < threshold).select("owner"))
    return corpus.join(broadcast_if_small(small), "owner", "left_semi")


def line_array(content: str | Column) -> Column:
    """Lines split at each line feed; a final line feed adds no line and
    empty content has no lines."""
    c = F.col(content) if isinstance(content, str) else content
    parts = F.split(c, "\n", -1)
    trimmed = F.when(c.endswith("\n"), F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(1)))) \
        .otherwise(parts)
    return F.when((c == "") | c.isNull(), F.array().cast("array<string>")).otherwise(trimmed)


def markdown_stats(files: DataFrame) -> DataFrame:
    lines = line_array("content")
    return files.select("path", F.size(lines).cast("long").alias("lines"),
                        F.size(F.filter(lines, lambda x: x.startswith("#"))).cast("long")
                        .alias("headings"))


def word_counts(texts: DataFrame, text: str, k: int = 20,
                stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """The k most frequent non-stop words, ties by word: rank, word, occurrences."""
    stop = [w.lower() for w in stop_words]
    counted = (texts.select(F.explode(words(text)).alias("word"))
               .filter(~F.col("word").isin(*stop))
               .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))
    return top_k(counted, k, [F.desc("occurrences"), F.asc("word")]).select(
        "rank", "word", "occurrences")


# --- notebooks -----------------------------------------------------------------

def parse_notebooks(notebooks: DataFrame) -> DataFrame:
    """``path, cells`` where cells is an array of variants, or a reason.

    A notebook parses when its content is a JSON object with a ``cells``
    array.
    """
    v = F.try_parse_json(F.col("content"))
    cells = F.try_variant_get(v, "$.cells", "array<variant>")
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    reason = (F.when(~F.coalesce(is_object, F.lit(False)), F.lit("unparsable"))
              .when(cells.isNull(), F.lit("no cells")))
    return notebooks.select("path", cells.alias("cells"), reason.alias("reason"))


def _source_lines(source: Column) -> Column:
    """A cell's source as lines: an array of strings as stored, or one
    string cut after each line feed."""
    as_list = F.try_variant_get(source, "$", "array<string>")
    as_text = F.try_variant_get(source, "$", "string")
    cut = F.regexp_extract_all(as_text, F.lit("[^\\n]*\\n|[^\\n]+"), 0)
    return F.coalesce(as_list, cut, F.array().cast("array<string>"))


def notebook_lines(parsed: DataFrame) -> DataFrame:
    """``path, cell, cell_type, line, text`` for every source line."""
    cells = parsed.filter(F.col("reason").isNull()).select(
        "path", F.posexplode("cells").alias("cell", "c"))
    lines = cells.select(
        "path", F.col("cell").cast("int"),
        F.try_variant_get(F.col("c"), "$.cell_type", "string").alias("cell_type"),
        F.posexplode(_source_lines(F.try_variant_get(F.col("c"), "$.source", "variant")))
        .alias("line", "text"))
    return lines.select("path", "cell", "cell_type", F.col("line").cast("int"), "text")


def import_lines(lines: DataFrame) -> DataFrame:
    """Code lines that are import statements, without their final line feed."""
    t = F.col("text")
    is_import = t.startswith("import ") | (t.startswith("from ") & t.contains("import "))
    return (lines.filter((F.col("cell_type") == "code") & is_import)
            .select("path", "cell", "line", F.regexp_replace(t, "\\n$", "").alias("text")))


def _strip(c: Column) -> Column:
    """Without white space of any kind at either end."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _cut_alias(c: Column) -> Column:
    return _strip(F.regexp_replace(c, r"(^|\s)as(\s.*|$)", ""))


def normalize_imports(imports: DataFrame) -> DataFrame:
    """One row per distinct dotted name of each import line, with its
    library, module and element parts.

    The statement is cut at the first '#', parentheses are removed, and
    aliases ('as ...') are dropped; 'from M import a, b' gives 'M.a' and
    'M.b'; relative modules and empty items give nothing.
    """
    stmt = _strip(F.translate(F.regexp_replace(F.col("text"), "#.*$", ""), "()", ""))
    from_mod = F.regexp_extract(stmt, r"^from\s+(.*?)\s+import(\s+(.*))?$", 1)
    from_items = F.regexp_extract(stmt, r"^from\s+(.*?)\s+import(\s+(.*))?$", 3)
    plain_items = F.regexp_extract(stmt, r"^import\s+(.*)$", 1)
    is_from = stmt.startswith("from ")
    module = _cut_alias(from_mod)
    items = F.split(F.when(is_from, from_items).otherwise(plain_items), ",")
    names = F.transform(items, lambda i: _cut_alias(i))
    names = F.filter(names, lambda n: (n != "") & ~n.startswith("."))
    full = F.when(is_from, F.when((module != "") & ~module.startswith("."),
                                  F.transform(names, lambda n: F.concat(module, F.lit("."), n)))
                  .otherwise(F.array().cast("array<string>"))).otherwise(names)
    rows = (imports.select("path", "cell", "line", F.explode(full).alias("name"))
            .dropDuplicates(["path", "cell", "line", "name"]))
    parts = F.split(F.col("name"), r"\.", -1)
    return rows.select("path", "cell", "line", "name",
                       F.get(parts, 0).alias("library"), F.get(parts, 1).alias("module"),
                       F.get(parts, 2).alias("element"))


def data_file_literals(lines: DataFrame) -> DataFrame:
    """Distinct (path, literal) of quoted data-file names in code lines."""
    match = F.regexp_extract(F.col("text"), DATA_FILE_PATTERN, 0)
    hits = (lines.filter(F.col("cell_type") == "code")
            .select("path", match.alias("m")).filter(F.col("m") != "")
            .dropDuplicates(["path", "m"]))
    return hits.select("path", F.translate("m", "'\"", "").alias("literal")).dropDuplicates()


def literal_extensions(literals: DataFrame, k: int = 10) -> DataFrame:
    counted = (literals.select(F.substring_index("literal", ".", -1).alias("extension"))
               .groupBy("extension").agg(F.count(F.lit(1)).alias("notebooks")))
    return top_k(counted, k, [F.desc("notebooks"), F.asc("extension")]).select(
        "rank", "extension", "notebooks")


def literal_topics(literals: DataFrame, k: int = 20, generic: Sequence[str] = GENERIC_STEMS,
                   shortest: int = 4, longest: int = 14) -> DataFrame:
    stem = F.trim(F.lower(F.element_at(F.split("literal", r"\.", -1), -2)))
    counted = (literals.select(stem.alias("stem"))
               .filter(~F.col("stem").isin(*generic) & (F.length("stem") >= shortest)
                       & (F.length("stem") <= longest))
               .groupBy("stem").agg(F.count(F.lit(1)).alias("occurrences")))
    return top_k(counted, k, [F.desc("occurrences"), F.asc("stem")]).select(
        "rank", "stem", "occurrences")


# --- popularity, presence and correlation -----------------------------------------

def popularity(imports: DataFrame, level: str, n_notebooks: int, k: int = 20) -> DataFrame:
    """Top k names at ``level`` by distinct importing notebooks."""
    counted = (imports.filter(F.col(level).isNotNull())
               .groupBy(F.col(level).alias("name"))
               .agg(F.count_distinct("path").alias("notebooks")))
    best = top_k(counted, k, [F.desc("notebooks"), F.asc("name")])
    return best.select("rank", "name", "notebooks",
                       (F.col("notebooks") * F.lit(100.0) / F.lit(float(n_notebooks)))
                       .alias("percent"))


def presence_wide(imports: DataFrame, level: str, names: Sequence[str]) -> DataFrame:
    """One row per importing notebook with a 0/1 column ``p<i>`` per name,
    exact match at ``level``."""
    if not names:
        return imports.select("path").distinct()
    flags = [F.max(F.when(F.col(level) == F.lit(n), F.lit(1)).otherwise(F.lit(0))).alias(f"p{i}")
             for i, n in enumerate(names)]
    return imports.groupBy("path").agg(*flags)


def correlations(wide: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of 0/1 presence columns,
    NULL when either column is constant.

    Spark ML's ``Correlation`` aggregates the k x k moment matrix in one
    distributed pass; only that matrix reaches the driver.
    """
    k = len(names)
    vec = VectorAssembler(inputCols=[f"p{i}" for i in range(k)], outputCol="_v").transform(
        wide.select(*[F.col(f"p{i}").cast("double") for i in range(k)]))
    matrix = Correlation.corr(vec, "_v", "pearson").first()[0].toArray()
    spread = wide.agg(*[(F.max(f"p{i}") - F.min(f"p{i}")).alias(f"d{i}") for i in range(k)]).first()
    constant = [not spread[f"d{i}"] for i in range(k)]
    rows = []
    for i in range(k):
        for j in range(k):
            value = float(matrix[i, j])
            unusable = constant[i] or constant[j] or math.isnan(value)
            rows.append((names[i], names[j], None if unusable else value))
    return wide.sparkSession.createDataFrame(rows, "name_a string, name_b string, corr double")


def pair_lift(wide: DataFrame, names: Sequence[str]) -> DataFrame:
    """How often each unordered pair of the given names is imported by the
    same notebook: ``name_a, name_b, notebooks, support, confidence, lift``.

    ``support`` is the share of importing notebooks holding both,
    ``confidence`` the share of ``name_a``'s notebooks that also hold
    ``name_b``, and ``lift`` the ratio of ``support`` to what independent
    use would give (NULL when either name is never used).  Every count
    comes from one aggregate over the presence columns, so no pairs are
    formed per notebook; the k(k-1)/2 result rows are unpacked from that
    single row.
    """
    k = len(names)
    pairs = [(i, j) for i in range(k) for j in range(i + 1, k)]
    if not pairs:
        return wide.sparkSession.createDataFrame(
            [], "name_a string, name_b string, notebooks long, support double, "
                "confidence double, lift double")
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(f"p{i}").alias(f"s{i}") for i in range(k)]
    aggs += [F.sum(F.col(f"p{i}") * F.col(f"p{j}")).alias(f"b{i}_{j}") for i, j in pairs]
    cells = F.explode(F.array(*[
        F.struct(F.lit(names[i]).alias("name_a"), F.lit(names[j]).alias("name_b"),
                 F.col(f"s{i}").alias("na"), F.col(f"s{j}").alias("nb"),
                 F.col(f"b{i}_{j}").alias("both"))
        for i, j in pairs]))
    one = wide.agg(*aggs).select("n", cells.alias("c")).select("n", "c.*")
    both, n = F.col("both").cast("double"), F.col("n").cast("double")
    return one.select(
        "name_a", "name_b", F.col("both").cast("long").alias("notebooks"),
        F.try_divide(both, n).alias("support"),
        F.try_divide(both, F.col("na").cast("double")).alias("confidence"),
        F.try_divide(both * n, F.col("na").cast("double") * F.col("nb").cast("double"))
        .alias("lift"))


def strongest(corr: DataFrame, k: int = 10) -> DataFrame:
    strength = (corr.groupBy("name_a")
                .agg(F.coalesce(F.sum(F.abs("corr")), F.lit(0.0)).alias("strength")))
    return top_k(strength.withColumnRenamed("name_a", "name"), k,
                 [F.desc(rounded("strength")), F.asc("name")]).select("rank", "name", "strength")
