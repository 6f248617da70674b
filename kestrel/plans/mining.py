"""Repository-mining jobs over ``repositories`` and the crawl listing ``repo_files``.

The corpus is the wanted files of the crawl (markdown, notebooks, Python
and shell files outside tool folders); the mined corpus leaves out owners
with very many files.  Markdown, notebook, import and data-file statistics
are computed over the mined corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import corpus as C
from kestrel.operators.common import rank_rows
from kestrel.operators.ordered import exact_quantiles, global_row_number
from kestrel.operators.profile import histogram
from kestrel.operators.search import search
from kestrel.session import cut_lineage, keep, output_path
from kestrel.sources.folders import scan_folder
from kestrel.sources.tables import read_table, write_csv

LEVELS = ("library", "module", "element")
OWNER_EDGES = (1, 6, 11, 21, 100)
README_EDGES = (1, 21, 41, 81)
CORPUS_COLUMNS = ["path", "owner", "repo_name", "file_name", "extension"]


def select_repositories(spark: SparkSession, base: str, language: str = "Jupyter Notebook",
                        out: str | None = None) -> DataFrame:
    """Repositories of one language ranked by stars, written as CSV."""
    repos = read_table(spark, base, "repositories").dropDuplicates(["full_name"])
    kept = repos.filter(F.col("language") == F.lit(language))
    ranked = global_row_number(kept, [F.desc("stars"), F.asc("full_name")]) \
        .select(F.col("rank").cast("int").alias("rank"), "full_name", "clone_url", "description",
                "created_at", "stars")
    path = out or output_path(spark, "select_repositories")
    write_csv(ranked, path)
    return ranked


def _corpus(spark: SparkSession, base: str) -> DataFrame:
    return C.corpus_files(read_table(spark, base, "repo_files"))


def download_corpus(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The corpus table, stored, with failed fetches and short paths quarantined."""
    root = out or output_path(spark, "download_corpus")
    _corpus(spark, base).write.mode("overwrite").parquet(f"{root}/corpus")
    C.rejected_files(read_table(spark, base, "repo_files")).write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/corpus").select(*CORPUS_COLUMNS, "content")


def folder_inventory(spark: SparkSession, root: str, left_out: str = ".csv") -> DataFrame:
    """Size, lines and checksum of every file of a downloaded folder of repositories, data files left out."""
    files = scan_folder(spark, root).filter(~F.col("path").endswith(left_out))
    lines = F.size(C.line_array(F.col("content").cast("string"))).cast("long")
    return files.select("path", "size_bytes", lines.alias("lines"), F.sha2("content", 256).alias("sha256"))


def parse_file_paths(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Owner, repository and file name of every path inside a repository;
    paths outside any repository are quarantined."""
    p = C.with_path_parts(read_table(spark, base, "repo_files").select("path", "fetched_at")
                          .dropDuplicates(["path"]))
    short = p.filter(F.size("_parts") < 3)
    short.select("path", "fetched_at", F.lit("short path").alias("reason")) \
        .write.mode("overwrite").parquet(out or output_path(spark, "parse_file_paths_quarantine"))
    return p.filter(F.size("_parts") >= 3).select("path", "owner", "repo_name", "file_name")


def files_per_owner(spark: SparkSession, base: str) -> DataFrame:
    """Corpus files, notebooks and repositories per owner."""
    return C.files_per_owner(_corpus(spark, base))


def _mined(spark: SparkSession, base: str, threshold: int = 100) -> DataFrame:
    return C.drop_large_owners(_corpus(spark, base), threshold)


def drop_large_owners(spark: SparkSession, base: str, threshold: int = 100) -> DataFrame:
    """The mined corpus: owners with fewer than ``threshold`` files."""
    return _mined(spark, base, threshold).select(*CORPUS_COLUMNS)


def extension_counts(spark: SparkSession, base: str) -> DataFrame:
    """Mined files per extension with their percent share."""
    counts = _mined(spark, base).groupBy("extension").agg(F.count(F.lit(1)).alias("files"))
    # one row per extension: a small table, so the total is a plain window
    total = F.sum("files").over(Window.partitionBy())
    return counts.select("extension", "files", (F.col("files") * 100.0 / total).alias("share"))


def _notebook_counts(spark: SparkSession, base: str) -> DataFrame:
    return (_mined(spark, base).filter(F.col("extension") == "ipynb")
            .groupBy("owner").agg(F.count(F.lit(1)).alias("notebooks")))


def _markdown(spark: SparkSession, base: str) -> DataFrame:
    return _mined(spark, base).filter(F.col("file_name").endswith("md"))


def readme_line_stats(spark: SparkSession, base: str) -> DataFrame:
    """Lines and heading lines of every mined markdown file."""
    return C.markdown_stats(_markdown(spark, base))


def notebooks_per_owner_summary(spark: SparkSession, base: str) -> DataFrame:
    """Mean and median notebooks per owner and README lines per file."""
    nb = _notebook_counts(spark, base)
    md = readme_line_stats(spark, base)

    def summary(df: DataFrame, col: str, measure: str) -> DataFrame:
        stats = df.agg(F.count(F.lit(1)).alias("n"), F.avg(col).alias("mean"))
        med = exact_quantiles(df, col, [0.5], names=["median"]).withColumn("measure", F.lit(measure))
        return stats.select(F.lit(measure).alias("measure"), "n", "mean").join(
            F.broadcast(med), "measure", "left")

    return summary(nb, "notebooks", "notebooks_per_owner").unionByName(
        summary(md, "lines", "readme_lines")).select("measure", "n", "mean", "median")


def notebooks_per_owner_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Owners per notebook-count bin, edges 1, 6, 11, 21, 100."""
    return histogram(_notebook_counts(spark, base), "notebooks", OWNER_EDGES, "owners")


def readme_length_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Markdown files per line-count bin, edges 1, 21, 41, 81."""
    return histogram(readme_line_stats(spark, base), "lines", README_EDGES, "files")


def readme_word_frequencies(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k most frequent non-stop words of the mined markdown files."""
    return C.word_counts(_markdown(spark, base), "content", k)


# --- notebooks ------------------------------------------------------------------------

def _parsed_notebooks(spark: SparkSession, base: str) -> DataFrame:
    nbs = _mined(spark, base).filter(F.col("extension") == "ipynb").select("path", "content")
    return C.parse_notebooks(nbs)


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return C.notebook_lines(_parsed_notebooks(spark, base))


def notebook_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Source lines of every cell of the mined notebooks; notebooks that do
    not parse or lack cells are quarantined with the reason."""
    parsed = keep(_parsed_notebooks(spark, base))
    parsed.filter(F.col("reason").isNotNull()).select("path", "reason") \
        .write.mode("overwrite").parquet(out or output_path(spark, "notebook_quarantine"))
    return C.notebook_lines(parsed)


def notebook_heading_words(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k most frequent non-stop words of markdown headings in notebooks."""
    heads = _lines(spark, base).filter((F.col("cell_type") == "markdown")
                                       & F.col("text").startswith("#"))
    return C.word_counts(heads, "text", k)


def notebook_import_lines(spark: SparkSession, base: str) -> DataFrame:
    """Import statements in notebook code cells."""
    return C.import_lines(_lines(spark, base))


def _imports(spark: SparkSession, base: str) -> DataFrame:
    return C.normalize_imports(C.import_lines(_lines(spark, base)))


def normalized_imports(spark: SparkSession, base: str) -> DataFrame:
    """Dotted imported names with their library, module and element."""
    return _imports(spark, base)


def import_depth_counts(spark: SparkSession, base: str) -> DataFrame:
    """Imported names per number of dots."""
    return (_imports(spark, base)
            .select(F.regexp_count(F.col("name"), F.lit(r"\.")).cast("int").alias("depth"))
            .groupBy("depth").agg(F.count(F.lit(1)).alias("imports")))


def data_file_literals(spark: SparkSession, base: str) -> DataFrame:
    """Quoted data-file names in notebook code, once per notebook."""
    return C.data_file_literals(_lines(spark, base))


def data_file_extensions(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k most common data-file extensions."""
    return C.literal_extensions(C.data_file_literals(_lines(spark, base)), k)


def analysis_topics(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k most common data-file name stems."""
    return C.literal_topics(C.data_file_literals(_lines(spark, base)), k)


# --- popularity and correlation ---------------------------------------------------------

def _mined_notebook_count(spark: SparkSession, base: str) -> int:
    return _mined(spark, base).filter(F.col("extension") == "ipynb").count()


def library_popularity(spark: SparkSession, base: str, level: str = "library",
                       k: int = 20) -> DataFrame:
    """The k most imported names at a level, with percent of all mined notebooks."""
    return C.popularity(_imports(spark, base), level, _mined_notebook_count(spark, base), k)


def _presence_of(imports: DataFrame, level: str, k: int = 20) -> tuple[list[str], DataFrame]:
    """The k most imported names at a level, and which notebook imports them."""
    names = [r["name"] for r in C.popularity(imports, level, 1, k).orderBy("rank").collect()]
    return names, C.presence_wide(imports, level, names)


def _presence(spark: SparkSession, base: str, level: str, k: int = 20) -> tuple[list[str], DataFrame]:
    return _presence_of(cut_lineage(_imports(spark, base)), level, k)


def library_presence_matrix(spark: SparkSession, base: str, level: str = "library",
                            k: int = 20) -> DataFrame:
    """Notebook x popular-name 0/1 presence with each notebook's sort rank."""
    names, wide = _presence(spark, base, level, k)
    order = [F.desc(f"p{i}") for i in range(len(names))] + [F.asc("path")]
    ranked = global_row_number(wide, order, "sort_rank")
    cells = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.col(f"p{i}").alias("present"))
                                for i, n in enumerate(names)])) if names else None
    if cells is None:
        return spark.createDataFrame([], "path string, name string, present int, sort_rank long")
    return ranked.select("path", cells.alias("c"), "sort_rank").select(
        "path", "c.name", F.col("c.present").cast("int").alias("present"), "sort_rank")


def _correlations(spark: SparkSession, names: list[str], wide: DataFrame) -> DataFrame:
    if not names:
        return spark.createDataFrame([], "name_a string, name_b string, corr double")
    return C.correlations(wide, names)


def library_correlations(spark: SparkSession, base: str, level: str = "library",
                         k: int = 20) -> DataFrame:
    """Pearson correlation between presence columns of the popular names."""
    return _correlations(spark, *_presence(spark, base, level, k))


def library_pair_lift(spark: SparkSession, base: str, level: str = "library",
                      k: int = 20) -> DataFrame:
    """Pairs of popular names used by the same notebook, with support,
    confidence and lift, ranked by lift (ties: more shared notebooks, then
    the names)."""
    names, wide = _presence(spark, base, level, k)
    pairs = C.pair_lift(wide, names)
    return rank_rows(pairs, [F.desc_nulls_last("lift"), F.desc("notebooks"), F.asc("name_a"),
                             F.asc("name_b")]) \
        .select("rank", "name_a", "name_b", "notebooks", "support", "confidence", "lift")


def most_correlated_libraries(spark: SparkSession, base: str, level: str = "library",
                              k: int = 10) -> DataFrame:
    """Popular names with the largest summed absolute correlation."""
    return C.strongest(library_correlations(spark, base, level), k)


def import_report(spark: SparkSession, base: str) -> DataFrame:
    """Popularity and correlation rank of imported names at every level.

    The imports are found once and stored; all levels read them from there.
    """
    imports, n_notebooks = cut_lineage(_imports(spark, base)), _mined_notebook_count(spark, base)
    parts = []
    for level in LEVELS:
        strongest = C.strongest(_correlations(spark, *_presence_of(imports, level)))
        corr = strongest.select("name", F.col("rank").alias("corr_rank"))
        parts.append(C.popularity(imports, level, n_notebooks).join(F.broadcast(corr), "name", "left").select(
            F.lit(level).alias("level"), "rank", "name", "notebooks", "percent", "corr_rank"))
    return reduce(DataFrame.unionByName, parts)


# --- repositories and their files -----------------------------------------------------

def repository_report(spark: SparkSession, base: str) -> DataFrame:
    """Every repository with its stars and what its crawled files hold."""
    name = F.concat("owner", F.lit("/"), "repo_name").alias("full_name")
    files = _corpus(spark, base)
    lines = F.when(F.col("file_name") == "README.md", F.size(C.line_array("content")).cast("long"))
    held = files.groupBy(name).agg(F.count(F.lit(1)).alias("files"), F.count_if(F.col("extension") == "ipynb").alias("notebooks"),
                                   F.max(lines).alias("readme_lines"))
    notebooks = files.filter(F.col("extension") == "ipynb").select("path", "content")
    imports = C.normalize_imports(C.import_lines(C.notebook_lines(C.parse_notebooks(notebooks))))
    libraries = (C.with_path_parts(imports.select("path", "library").distinct()).groupBy(name)
                 .agg(F.count_distinct("library").alias("libraries")))
    failed = (C.with_path_parts(read_table(spark, base, "repo_files").filter(C.is_wanted("path") & F.col("fetch_error").isNotNull())
                                .select("path").distinct())
              .filter(F.size("_parts") >= 3).groupBy(name).agg(F.count(F.lit(1)).alias("failed_files")))
    repos = read_table(spark, base, "repositories").dropDuplicates(["full_name"]).select("full_name", "language", "stars")
    counts = ["files", "notebooks", "libraries", "failed_files"]
    return (repos.join(held, "full_name", "left").join(libraries, "full_name", "left").join(failed, "full_name", "left")
            .fillna(0, counts).select("full_name", "language", "stars", "files", "notebooks", "readme_lines", *counts[2:]))


def library_trends(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """How many notebooks import each popular library, by the year in which their repository was created."""
    repos = read_table(spark, base, "repositories").dropDuplicates(["full_name"]).select(
        "full_name", F.year("created_at").alias("year"))
    notebooks = (_mined(spark, base).filter(F.col("extension") == "ipynb")
                 .select("path", F.concat("owner", F.lit("/"), "repo_name").alias("full_name"))
                 .join(repos, "full_name").select("path", "year"))
    imports = cut_lineage(_imports(spark, base).select("path", "library").distinct())
    names = [r["name"] for r in C.popularity(imports, "library", 1, k).collect()]
    years = notebooks.groupBy("year").agg(F.count(F.lit(1)).alias("year_notebooks"))
    every = years.select("year", "year_notebooks", F.explode(F.array(*[F.lit(n) for n in names]).cast("array<string>")).alias("library"))
    used = (imports.filter(F.col("library").isin(names)).join(notebooks, "path").groupBy("library", "year")
            .agg(F.count(F.lit(1)).alias("notebooks")))
    return every.join(used, ["library", "year"], "left").fillna(0, ["notebooks"]).select(
        "library", "year", "notebooks", "year_notebooks", (F.col("notebooks") * 100.0 / F.col("year_notebooks")).alias("percent"))


def search_repositories(spark: SparkSession, base: str, phrase: str = "data science ***") -> DataFrame:
    """Repositories ranked for a search phrase by their names, descriptions and markdown files."""
    repos = read_table(spark, base, "repositories").dropDuplicates(["full_name"])
    about = repos.select("full_name", F.explode(F.array("full_name", "description")).alias("text"))
    files = _markdown(spark, base).select(F.concat("owner", F.lit("/"), "repo_name").alias("full_name"), F.col("content").alias("text"))
    return search(repos, about.unionByName(files), phrase, "full_name")


# ---------------------------------------------------------------------------
# The same results stated in SQL over ``repositories`` and ``repo_files``.

SELECT_REPOSITORIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY stars DESC, full_name) AS INTEGER) AS rank,
       full_name, clone_url, description, created_at, stars
FROM (SELECT DISTINCT ON (full_name) * FROM repositories) WHERE language = 'Jupyter Notebook'"""

_FILES_SQL = """
SELECT *, string_split(path, '/') AS parts FROM (SELECT DISTINCT ON (path) * FROM repo_files)"""

PARSE_FILE_PATHS_SQL = f"""
SELECT path, parts[1] AS owner, parts[2] AS repo_name, array_to_string(parts[3:], '/') AS file_name
FROM ({_FILES_SQL}) WHERE len(parts) >= 3"""

_STATUS_SQL = f"""
SELECT *, parts[1] AS owner, parts[2] AS repo_name, array_to_string(parts[3:], '/') AS file_name,
       CASE WHEN contains(parts[len(parts)], '.') THEN string_split(parts[len(parts)], '.')[-1] END
         AS extension,
       list_has_any(parts[1:len(parts) - 1], ['.ipynb_checkpoints', 'node_modules']) AS tool_dir
FROM ({_FILES_SQL})"""

DOWNLOAD_CORPUS_SQL = f"""
SELECT path, owner, repo_name, file_name, extension, content FROM ({_STATUS_SQL})
WHERE len(parts) >= 3 AND NOT tool_dir AND extension IN ('md', 'ipynb', 'py', 'sh')
  AND fetch_error IS NULL AND content IS NOT NULL"""

FILES_PER_OWNER_SQL = f"""
SELECT owner, count(*) AS files, count(*) FILTER (WHERE extension = 'ipynb') AS notebooks,
       count(DISTINCT repo_name) AS repositories
FROM ({DOWNLOAD_CORPUS_SQL}) GROUP BY owner"""

_MINED_SQL = f"""
SELECT * FROM ({DOWNLOAD_CORPUS_SQL})
WHERE owner IN (SELECT owner FROM ({DOWNLOAD_CORPUS_SQL}) GROUP BY owner HAVING count(*) < 100)"""

DROP_LARGE_OWNERS_SQL = f"SELECT path, owner, repo_name, file_name, extension FROM ({_MINED_SQL})"

EXTENSION_COUNTS_SQL = f"""
SELECT extension, count(*) AS files, count(*) * 100.0 / sum(count(*)) OVER () AS share
FROM ({_MINED_SQL}) GROUP BY extension"""

_LINES_SQL = """CASE WHEN content = '' THEN []::VARCHAR[]
     WHEN suffix(content, chr(10)) THEN string_split(content, chr(10))[1:-2]
     ELSE string_split(content, chr(10)) END"""

README_LINE_STATS_SQL = f"""
SELECT path, CAST(len(ls) AS BIGINT) AS lines,
       CAST(len(list_filter(ls, lambda x: prefix(x, '#'))) AS BIGINT) AS headings
FROM (SELECT path, {_LINES_SQL} AS ls FROM ({_MINED_SQL}) WHERE suffix(file_name, 'md'))"""

_NB_COUNTS_SQL = f"""
SELECT owner, count(*) AS notebooks FROM ({_MINED_SQL}) WHERE extension = 'ipynb' GROUP BY owner"""

NOTEBOOKS_PER_OWNER_SUMMARY_SQL = f"""
SELECT 'notebooks_per_owner' AS measure, count(*) AS n, avg(notebooks) AS mean,
       median(notebooks)::DOUBLE AS median FROM ({_NB_COUNTS_SQL})
UNION ALL
SELECT 'readme_lines', count(*), avg(lines), median(lines)::DOUBLE FROM ({README_LINE_STATS_SQL})"""


def _histogram_sql(source: str, value: str, edges, labels, count_name: str) -> str:
    n = len(edges) - 1
    rows = []
    for i in range(n):
        lo, hi = edges[i], edges[i + 1]
        cond = f"{value} >= {lo} AND {value} {'<=' if i == n - 1 else '<'} {hi}"
        rows.append(f"SELECT {i + 1} AS bin, CAST({lo} AS BIGINT) AS lower, CAST({hi} AS BIGINT) AS upper, "
                    f"'{labels[i]}' AS label, (SELECT count(*) FROM ({source}) WHERE {cond}) AS {count_name}")
    body = " UNION ALL ".join(rows)
    return (f"SELECT bin, lower, upper, label, {count_name}, "
            f"CASE WHEN sum({count_name}) OVER () = 0 THEN NULL "
            f"ELSE {count_name} * 100.0 / sum({count_name}) OVER () END AS share FROM ({body})")


NOTEBOOKS_PER_OWNER_HISTOGRAM_SQL = _histogram_sql(
    _NB_COUNTS_SQL, "notebooks", OWNER_EDGES, ["1 to 5", "6 to 10", "11 to 20", "over 20"], "owners")

README_LENGTH_HISTOGRAM_SQL = _histogram_sql(
    README_LINE_STATS_SQL, "lines", README_EDGES, ["1 to 20", "21 to 40", "over 40"], "files")

SEARCH_REPOSITORIES_SQL = f"""
WITH r AS (SELECT DISTINCT ON (full_name) full_name, description FROM repositories),
parts AS (SELECT full_name, full_name AS text FROM r UNION ALL SELECT full_name, description FROM r
          UNION ALL SELECT owner || '/' || repo_name, content FROM ({_MINED_SQL}) WHERE suffix(file_name, 'md')),
w AS (SELECT full_name, lower(unnest(regexp_extract_all(text, '[\\p{{L}}\\p{{Nd}}]+'))) AS word
      FROM parts WHERE full_name IN (SELECT full_name FROM r)),
s AS (SELECT full_name, count(*) AS words FROM w GROUP BY full_name),
c AS (SELECT full_name, word, count(*) AS n FROM w WHERE word IN ('data', 'science') GROUP BY full_name, word),
d AS (SELECT word, ln(((SELECT count(*) FROM r) + 1.0) / (count(*) + 1.0)) AS weight FROM c GROUP BY word),
f AS (SELECT full_name, sum(n * weight) / any_value(words) AS score, CAST(count(*) AS INTEGER) AS matched
      FROM c JOIN d USING (word) JOIN s USING (full_name) GROUP BY full_name)
SELECT CAST(row_number() OVER (ORDER BY matched DESC, round(score, 9) DESC, full_name) AS INTEGER) AS rank,
       full_name, score, matched FROM f"""
