"""Analyses of the staged books beyond the four headline facts.

Every query aggregates the staged rows first (per author, title, year or
genre) and only then joins, ranks or compares, so no step handles one row
per appearance except the first, partially aggregated, shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwell.functions import percent, percent_hundredths, trim_text, variant_key
from chartwell.operators.aggregate import without_known
from chartwell.operators.ranking import rank_in_group, top_per_group
from chartwell.plans.warehouse import author_rows_with_nationality, genre_year_counts


def _with_year(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("year").isNotNull())


def nationality_by_year(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per list year and nationality: paired rows, distinct authors and rank in the year."""
    paired = author_rows_with_nationality(_with_year(staged), lookup, "year")
    per = paired.groupBy("year", "nationality").agg(
        F.sum("rows").cast("long").alias("bestseller_rows"),
        F.count_distinct("author").alias("distinct_authors"))
    ranked = rank_in_group(per, ["year"], [F.desc("bestseller_rows"), F.asc("nationality")],
                           "nationality_rank")
    return ranked.select("year", "nationality", "bestseller_rows", "distinct_authors", "nationality_rank")


def nationality_genre_matrix(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Paired rows per (nationality, genre), every year included."""
    paired = author_rows_with_nationality(staged, lookup, "genre")
    return paired.groupBy("nationality", "genre").agg(F.sum("rows").cast("long").alias("bestseller_rows"))


def genre_year_price_rating(staged: DataFrame) -> DataFrame:
    """Per list year and genre: rows and the mean price, rating and reviews."""
    return _with_year(staged).groupBy("year", "genre").agg(
        F.count(F.lit(1)).alias("bestseller_rows"),
        F.avg("price").alias("avg_price"),
        F.avg("user_rating").alias("avg_rating"),
        F.avg("reviews").alias("avg_reviews"))


def title_appearances(staged: DataFrame) -> DataFrame:
    """Per (author, title): appearances, distinct years and year span."""
    return staged.groupBy("author", "name").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.count_distinct("year").alias("distinct_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"))


def new_author_cohorts(staged: DataFrame) -> DataFrame:
    """Per list year: authors charting for the first time and returning authors.

    Works on distinct (author, year) pairs; each author's first year is a
    window over its own pairs, at most one row per list year.
    """
    pairs = _with_year(staged).select("author", "year").distinct()
    first = pairs.withColumn("__first", F.min("year").over(Window.partitionBy("author")))
    return first.groupBy("year").agg(
        F.count_if(F.col("year") == F.col("__first")).cast("long").alias("new_authors"),
        F.count_if(F.col("year") != F.col("__first")).cast("long").alias("returning_authors"))


def author_concentration(staged: DataFrame, top: int = 10) -> DataFrame:
    """Per list year: rows, distinct authors, the leading author and the top-``top`` share.

    The top authors of each year come from a row-number filter, which Spark
    evaluates as a partial per-partition limit before the shuffle, so at most
    ``top`` authors per year and partition move.
    """
    per_author = _with_year(staged).groupBy("year", "author").agg(F.count(F.lit(1)).alias("n"))
    totals = per_author.groupBy("year").agg(
        F.sum("n").cast("long").alias("bestseller_rows"),
        F.count(F.lit(1)).alias("distinct_authors"))
    leaders = (top_per_group(per_author, ["year"], [F.desc("n"), F.asc("author")], top, "__rank")
               .groupBy("year")
               .agg(F.min_by("author", "__rank").alias("top_author"),
                    F.min_by("n", "__rank").alias("top_author_rows"),
                    F.sum("n").alias("__top_rows")))
    return totals.join(leaders, "year").select(
        "year", "bestseller_rows", "distinct_authors", "top_author", "top_author_rows",
        percent("__top_rows", "bestseller_rows").alias("top10_share_pct"))


def repeat_bestseller_streaks(staged: DataFrame) -> DataFrame:
    """Per (author, title): years listed, longest run of consecutive years and its start.

    Consecutive distinct years share ``year - row_number``; each run is then
    one group. Ties between equally long runs go to the earliest.
    """
    years = _with_year(staged).select("author", "name", "year").distinct()
    w = Window.partitionBy("author", "name").orderBy("year")
    runs = (years.withColumn("__island", F.col("year") - F.row_number().over(w))
            .groupBy("author", "name", "__island")
            .agg(F.count(F.lit(1)).alias("__len"), F.min("year").alias("__start"),
                 F.max("year").alias("__end")))
    return runs.groupBy("author", "name").agg(
        F.sum("__len").cast("long").alias("distinct_years"),
        F.max("__len").alias("longest_streak"),
        F.max_by("__start", F.struct(F.col("__len"), -F.col("__start"))).alias("streak_start"),
        F.min("__start").alias("first_year"),
        F.max("__end").alias("last_year"))


def yearly_leaders(books: DataFrame) -> DataFrame:
    """The leading genre of each year (rows descending, genre ascending, null first)."""
    counts = genre_year_counts(books)
    return top_per_group(counts, ["year"], [F.desc("bestseller_rows"), F.asc_nulls_first("genre")], 1)


def genre_turning_points(staged: DataFrame) -> DataFrame:
    """Years whose leading genre differs from the previous list year present.

    The comparison runs over one row per list year; list years are bounded
    (1-9999), so that final ordered window is small by construction.
    """
    leaders = yearly_leaders(_with_year(staged)).select("year", "genre")
    w = Window.orderBy("year")
    compared = leaders.select("year", "genre",
                              F.lag("year").over(w).alias("previous_year"),
                              F.lag("genre").over(w).alias("previous_genre"))
    return (compared.where(F.col("previous_year").isNotNull()
                           & ~F.col("genre").eqNullSafe(F.col("previous_genre")))
            .select("year", "previous_year", "genre", "previous_genre"))


def genre_share_change(staged: DataFrame) -> DataFrame:
    """Each (year, genre) share of its year and its change from the year before.

    Shares are kept in exact hundredths so the change is exact too.
    """
    counts = genre_year_counts(_with_year(staged))
    shares = counts.select("year", "genre",
                           percent_hundredths("bestseller_rows", "total_rows").alias("__h"))
    previous = shares.select((F.col("year") + 1).alias("__y"), F.col("genre").alias("__g"),
                             F.col("__h").alias("__ph"))
    joined = shares.join(previous, (F.col("year") == F.col("__y")) & F.col("genre").eqNullSafe(F.col("__g")),
                         "left")
    return joined.select(
        "year", "genre",
        (F.col("__h") / 100.0).alias("pct_of_year"),
        (F.col("__ph") / 100.0).alias("previous_pct"),
        ((F.col("__h") - F.col("__ph")) / 100.0).alias("change_pct"))


def author_variant_candidates(staged: DataFrame) -> DataFrame:
    """Groups of distinct author spellings sharing a key without spaces, dots or case.

    The warehouse keeps such spellings apart; this list is for curators.
    """
    authors = staged.where(F.col("author") != "").select("author").distinct()
    keyed = authors.withColumn("variant_key", variant_key("author"))
    grouped = keyed.groupBy("variant_key").agg(
        F.array_sort(F.collect_list("author")).alias("authors"),
        F.count(F.lit(1)).alias("n_authors"))
    return grouped.where(F.col("n_authors") >= 2)


def lookup_coverage_by_year(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per list year: staged rows, rows whose author has a lookup line, and that share.

    Shows whether the nationality enrichment keeps up as new authors chart.
    Authors are matched exactly as the warehouse joins them (keys untrimmed);
    each author is flagged once, so repeated lookup keys do not inflate it.
    """
    known = lookup.select("author").distinct().withColumn("__known", F.lit(True))
    per_author = _with_year(staged).groupBy("year", "author").agg(F.count(F.lit(1)).alias("n"))
    flagged = per_author.join(known, "author", "left")
    per_year = flagged.groupBy("year").agg(
        F.sum("n").cast("long").alias("bestseller_rows"),
        F.sum(F.when(F.col("__known"), F.col("n")).otherwise(0)).cast("long").alias("matched_rows"))
    return per_year.select("year", "bestseller_rows", "matched_rows",
                           percent("matched_rows", "bestseller_rows").alias("coverage_pct"))


def title_genre_conflicts(staged: DataFrame) -> DataFrame:
    """Titles of an author listed under two or more distinct genres.

    The genre facts count such a title once per genre; curators decide which
    label is right. The distinct labels of one title form a small set.
    """
    with_genre = staged.where(F.col("genre").isNotNull())
    grouped = with_genre.groupBy("author", "name").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.array_sort(F.collect_set("genre")).alias("genres"))
    return grouped.where(F.size("genres") >= 2)


def genre_label_variants(staged: DataFrame) -> DataFrame:
    """Genre labels that differ only by case, spaces, hyphens or underscores.

    'Non Fiction', 'non fiction' and 'Non-Fiction' are separate groups in the
    genre facts; this lists each family of labels with its rows so curators
    can map them to one label. Labels are reduced to distinct values first.
    """
    labels = (staged.where(F.col("genre").isNotNull())
              .groupBy("genre").agg(F.count(F.lit(1)).alias("rows")))
    keyed = labels.withColumn("genre_key", F.lower(F.regexp_replace("genre", r"[\s_-]", "")))
    grouped = keyed.groupBy("genre_key").agg(
        F.array_sort(F.collect_list("genre")).alias("labels"),
        F.count(F.lit(1)).alias("n_labels"),
        F.sum("rows").cast("long").alias("bestseller_rows"))
    return grouped.where(F.col("n_labels") >= 2)


def genre_price_bands(staged: DataFrame) -> DataFrame:
    """Appearances per list year, genre and price band; a price that does not parse has no band."""
    band = (F.when(F.col("price") < 10, "0-9").when(F.col("price") < 20, "10-19")
            .when(F.col("price").isNotNull(), "20+"))
    return (staged.where(F.col("year").isNotNull()).groupBy("year", "genre", band.alias("price_band"))
            .agg(F.count("*").alias("bestseller_rows")))


def author_first_listing_lag(staged: DataFrame) -> DataFrame:
    """Per author, years from the first list year to the first landing batch that carried that year.

    ``staged`` has ``author, year`` and the ``load_id`` of the batch, a date.
    """
    first = F.min(F.when(F.col("year").isNotNull(), F.struct("year", "load_id")))
    return staged.groupBy("author").agg(first.alias("first")).select(
        "author", F.col("first.year").alias("first_year"), F.col("first.load_id").alias("first_load_id"),
        (F.substring("first.load_id", 1, 4).try_cast("long") - F.col("first.year")).alias("lag_years"))


def nationality_suggestions(entries: DataFrame, origins: DataFrame) -> DataFrame:
    """Nationalities of curated look-alike spellings for charting authors the lookup does not resolve.

    The last landed line of a lookup author counts. Book lines are counted per
    author before any join, and each spelling key carries its distinct
    nationalities, so no pairs of spellings are formed.
    """
    landed = F.struct("load_id", "source_file", "line_no")
    curated = (origins.select(trim_text("author").alias("author"), trim_text("nationality").alias("nationality"),
                              landed.alias("landed")).where("author != ''")
               .groupBy("author").agg(F.max_by("nationality", "landed").alias("nationality"))
               .where("nationality != '' AND nationality != 'Unknown'"))
    alike = curated.groupBy(variant_key("author").alias("spelling")).agg(
        F.sort_array(F.collect_set("nationality")).alias("nationalities"))
    authors = (entries.select(trim_text("author").alias("author")).where("author != ''")
               .groupBy("author").agg(F.count("*").alias("appearances")))
    return (without_known(authors, curated, "author").withColumn("spelling", variant_key("author"))
            .join(alike, "spelling").select("author", "appearances", "nationalities"))


def author_nationality_history(origins: DataFrame) -> DataFrame:
    """Periods ``author, nationality, valid_from, valid_to`` in which a lookup author's nationality held.

    A landing batch's last line of an author counts. A period ends with the batch
    that brings another value (null being one); the latest has no ``valid_to``.
    """
    last = F.max(F.struct("source_file", "line_no", trim_text("nationality").alias("nationality")))
    per_batch = (origins.select(trim_text("author").alias("author"), "load_id", "source_file", "line_no", "nationality")
                 .where("author != ''").groupBy("author", "load_id").agg(last.alias("last"))
                 .select("author", "load_id", "last.nationality"))
    # One row per author and batch remains, so even a much corrected author has a short window.
    order = Window.partitionBy("author").orderBy("load_id")
    opens = F.lag("load_id").over(order).isNull() | ~F.lag("nationality").over(order).eqNullSafe(F.col("nationality"))
    periods = per_batch.withColumn("opens", opens).where("opens")
    return periods.select("author", "nationality", F.col("load_id").alias("valid_from"),
                          F.lead("load_id").over(order).alias("valid_to"))
