"""The archetype reports.

Every report takes decks in the canonical shape (or any table with the columns
it names) and returns a flat or lightly nested result. Group keys, the board,
the deck weight, thresholds and the activity cut-off are parameters, so the
operators also serve any "record with a weighted item list" data.

Scale notes
-----------
* Additive reports aggregate per source first and derive ``Both`` from the
  aggregated rows (:func:`rollup_additive`); distinct counts duplicate rows
  with :func:`with_both` before grouping, since they cannot be summed.
* Board reports work on board *lines* ``(id, n, name)``; a line table can come
  from exploding canonical boards or straight from the stored board tables.
* Consensus lists sum deck weights per ``(group, card, n)`` and rank runs of
  equally weighted copies instead of single copies, so no line is expanded;
  the per-group ranking is a ``row_number`` filter with a literal bound,
  planned as a ``WindowGroupLimit`` that trims each map task to the top runs
  first.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decklens.functions import date_key, net_wins, ntz_literal, ratio, smoothed_rate, to_epoch_seconds
from decklens.operators.rollup import rollup_additive, with_both
from decklens.schema import GROUP

# Activity of a deck without an update time runs until this instant.
DEFAULT_AS_OF = _dt.datetime(2025, 1, 1)
# Consensus list sizes: a 60-card maindeck and a 15-card sideboard.
MAIN_SLOTS = 60
SIDE_SLOTS = 15


def filter_min_matches(decks: DataFrame, k: int) -> DataFrame:
    """Keep decks with more than ``k`` matches played."""
    return decks.where(F.col("matches") > k)


def board_lines(decks: DataFrame, board: str, key: str = "id") -> DataFrame:
    """One row ``(key, n, name)`` per line of ``board``; an empty board yields none."""
    return decks.select(key, F.inline(board))


def deck_counts(decks: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Decks per ``keys`` (default: the standard group with the ``Both`` rollup)."""
    keys = keys or GROUP
    return rollup_additive(decks.select(*keys), keys, {"decks": F.count(F.lit(1))})


def source_rollup_counts(decks: DataFrame) -> DataFrame:
    """Decks per season under each source and under ``Both``."""
    return deck_counts(decks, ["seasonId", "sourceName"])


def restated_win_rates(versions: DataFrame, seasons: DataFrame, min_matches: int = 2) -> DataFrame:
    """Decks and win rate per season and archetype when the season closed and now, and the change.

    ``versions`` are those of ``versions_between`` the ends of all ``seasons(season_id, ends_at)``. A deck counts where its
    version of then, or of now, belongs to the season and has more than ``min_matches`` matches.
    """
    rows = filter_min_matches(versions, min_matches).join(seasons, F.col("seasonId") == F.col("season_id"))
    now = F.col("until").isNull()
    then = (F.col("ends_at") >= F.col("since")) & (now | (F.col("ends_at") < F.col("until")))
    rows = rows.select("seasonId", "archetypeId", "wins", "matches", F.coalesce(then, F.lit(False)).alias("then"), now.alias("now")).where("then or now")
    count = lambda view: F.count_if(F.col(view)).alias("decks" + view.title())
    total = lambda view, column: F.sum(F.when(F.col(view), F.col(column)))
    rate = lambda view: ratio(total(view, "wins"), total(view, "matches")).alias("winRate" + view.title())
    rates = rows.groupBy("seasonId", "archetypeId").agg(count("then"), count("now"), rate("then"), rate("now"))
    return rates.withColumn("change", F.col("winRateNow") - F.col("winRateThen"))


def archetype_win_rate(decks: DataFrame, min_matches: int = 2, group: list[str] | None = None) -> DataFrame:
    """Players, decks, wins, matches and raw and smoothed win rate per group.

    Decks with ``min_matches`` matches or fewer are left out before grouping.
    ``players`` is the exact distinct count of ``personId``.
    """
    group = group or GROUP
    rows = with_both(filter_min_matches(decks, min_matches).select(*group, "personId", "wins", "matches"))
    return (
        rows.groupBy(*group)
        .agg(
            F.count_distinct("personId").alias("players"),
            F.count(F.lit(1)).alias("decks"),
            F.sum("wins").cast("bigint").alias("wins"),
            F.sum("matches").cast("bigint").alias("matches"),
        )
        .withColumn("winRate", ratio("wins", "matches"))
        .withColumn("smoothedWinRate", smoothed_rate("wins", "matches"))
    )


def _whole_days(as_of: _dt.datetime) -> Column:
    """Whole days from a deck's creation to its update time (``as_of`` when null)."""
    end = F.coalesce(F.col("updatedDatetime"), ntz_literal(as_of))
    return F.floor((to_epoch_seconds(end) - to_epoch_seconds(F.col("createdDatetime"))) / F.lit(86400)).cast("int")


def active_days(decks: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Expand each deck into the days on which it was active.

    A deck is active at ``created + k x 24h`` for every ``k >= 0`` whose instant
    is not after its update time (``as_of`` when null). Exact 24-hour steps on
    zone-less UTC time always advance the calendar date by one, so the dates
    are ``date(created) + k`` for ``k`` up to the number of whole days between
    the two instants; a reversed interval yields nothing. Adds ``date`` (an
    integer ``yyyyMMdd``).
    """
    whole_days = _whole_days(as_of)
    steps = F.when(whole_days >= 0, F.sequence(F.lit(0), whole_days))
    return (
        decks.withColumn("_k", F.explode(steps))
        .withColumn("date", date_key(F.date_add(F.to_date("createdDatetime"), F.col("_k"))))
        .drop("_k")
    )


def archetype_day(decks: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF, group: list[str] | None = None) -> DataFrame:
    """Distinct active players per season, source, day and archetype (decks with matches > 0)."""
    group = group or GROUP
    rows = filter_min_matches(decks, 0).select(*group, "personId", "createdDatetime", "updatedDatetime")
    first = F.unix_date(F.to_date("createdDatetime"))
    spans = with_both(rows).select(*group, "personId", first.alias("_from"), (first + _whole_days(as_of)).alias("_to"))
    # Each deck adds only the days after those of the player's earlier decks, so players are counted without a distinct count.
    earlier = Window.partitionBy(*group, "personId").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.where("_to >= _from").withColumn("_from", F.greatest("_from", F.max("_to").over(earlier) + 1)).where("_to >= _from")
    days = spans.select(*group, "personId", F.explode(F.sequence("_from", "_to")).alias("_day"))
    days = days.withColumn("date", date_key(F.date_from_unix_date("_day")))
    keys = ["seasonId", "sourceName", "date", "archetypeId", "archetypeName"] if group == GROUP else [*group, "date"]
    return days.groupBy(*keys).agg(F.count("personId").alias("players"))


def _lines_with_facts(decks: DataFrame, board: str, facts: list[str], lines: DataFrame | None) -> DataFrame:
    """Board lines ``(card, n)`` carrying the deck columns ``facts``.

    Canonical decks carry their boards, so each line is generated straight
    from its deck row; a separate line table (``id, n, name``) is joined to
    the deck columns on the deck id instead.
    """
    if lines is None:
        return decks.select(*facts, F.inline(board)).withColumnRenamed("name", "card")
    return lines.select("id", F.col("name").alias("card"), "n").join(decks.select("id", *facts), "id")


def card_stats(
    decks: DataFrame, board: str = "maindeck", lines: DataFrame | None = None, group: list[str] | None = None
) -> DataFrame:
    """Per group and card: lines, wins, matches, inclusion rate, mean copies and win rate.

    Every board line counts (a card listed on two lines counts twice; ``n = 0``
    lines count). The inclusion denominator is every deck of the group,
    including decks with an empty board. ``lines`` defaults to the ``board``
    column of ``decks``.
    """
    group = group or GROUP
    joined = _lines_with_facts(decks, board, [*group, "wins", "matches"], lines)
    stats = rollup_additive(
        joined,
        [*group, "card"],
        {
            "decks": F.count(F.lit(1)),
            "wins": F.sum("wins").cast("bigint"),
            "matches": F.sum("matches").cast("bigint"),
            "copies": F.sum("n").cast("bigint"),
        },
    )
    totals = deck_counts(decks.select(*group), group).withColumnRenamed("decks", "_groupDecks")
    return (
        stats.join(totals, group)
        .select(
            *group,
            "card",
            "decks",
            "wins",
            "matches",
            ratio("decks", "_groupDecks").alias("includeRate"),
            ratio("copies", "decks").alias("includeAverageNumber"),
            ratio("wins", "matches").alias("winRate"),
        )
    )


def _copy_runs(line_rows: DataFrame, group: list[str]) -> DataFrame:
    """Runs of equally weighted slots: ``(group, card, lo, hi, weight)``.

    The weight of slot ``(card, copy)`` is the summed weight of the card's
    lines with ``n > copy``, so it only changes where some line's ``n`` ends.
    With the distinct counts ``n1 < n2 < ...`` of a card, copies
    ``[n(j-1), n(j))`` form one run whose weight is the summed weight of the
    lines with ``n >= n(j)``. No line is expanded into its copies, so a huge
    ``n`` costs one row.
    """
    key = [*group, "card"]
    per_source = line_rows.groupBy(*key, "n").agg(F.sum("weight").alias("_w"))
    per_count = with_both(per_source).repartition(*key).groupBy(*key, "n").agg(F.sum("_w").alias("_w"))
    down = Window.partitionBy(*key).orderBy(F.col("n").desc())
    return per_count.select(
        *key,
        F.lead("n", 1, 0).over(down).cast("bigint").alias("lo"),
        F.col("n").cast("bigint").alias("hi"),
        F.sum("_w").over(down.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("weight"),
    )


def _top_slot_counts(runs: DataFrame, group: list[str], k: int) -> DataFrame:
    """Per group, how many of the ``k`` heaviest slots (weight desc, card, copy) each card holds.

    Slots in a run share weight and card and are ordered by copy, so ordering
    runs by ``(weight desc, card, lo)`` orders the slots. Every run holds at
    least one slot, so only a group's first ``k`` runs can hold kept slots: the
    ``row_number`` bound lets Spark trim each map task to them before the
    shuffle. The running slot total then cuts the last kept run short.
    """
    w = Window.partitionBy(*group).orderBy(F.col("weight").desc(), F.col("card").asc(), F.col("lo").asc())
    size = F.col("hi") - F.col("lo")
    ranked = runs.select(
        *group, "card", size.alias("_size"),
        F.row_number().over(w).alias("_rank"),
        F.sum(size).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_through"),
    )
    before = F.col("_through") - F.col("_size")
    return ranked.where((F.col("_rank") <= F.lit(k)) & (before < F.lit(k))).select(
        *group, "card", F.least(F.col("_size"), F.lit(k) - before).alias("n")
    )


def consensus_board(
    weighted: DataFrame, board: str, k: int, group: list[str] | None = None, lines: DataFrame | None = None
) -> DataFrame:
    """Consensus list of one board: per group, an array of ``{name, n}``.

    ``weighted`` holds ``id``, the group columns, ``weight`` and (unless
    ``lines`` is given) the ``board`` array. A slot ``(card, copy)`` exists
    for copies ``0 .. n-1`` of every line; its weight is the summed weight of
    the group's lines of that card with ``n > copy``. The ``k`` heaviest slots
    are kept (zero weights qualify) and counted per card; the array is sorted
    by ``n`` descending, then name.

    Plan: lines are summed up per ``(group, card, n)`` before the sums count under
    ``Both`` too, dealt out by card for the runs; the runs and the top-slot ranking are
    windows, and the per-card counts and the list are aggregated in the
    ranking's partitioning by group, so they add no shuffle. At most ``k``
    rows reach each group's list.
    """
    group = group or GROUP
    line_rows = _lines_with_facts(weighted, board, [*group, "weight"], lines).where(F.col("n") > 0)
    kept = _top_slot_counts(_copy_runs(line_rows, group), group, k)
    per_card = kept.groupBy(*group, "card").agg(F.sum("n").alias("n"))
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("negN"), F.col("card").alias("name"))))
    return per_card.groupBy(*group).agg(
        F.transform(ordered, lambda s: F.struct(s["name"].alias("name"), (-s["negN"]).alias("n"))).alias("cards")
    )


def consensus_deck(
    decks: DataFrame,
    weight: Column,
    main: int = MAIN_SLOTS,
    side: int = SIDE_SLOTS,
    group: list[str] | None = None,
    maindeck_lines: DataFrame | None = None,
    sideboard_lines: DataFrame | None = None,
) -> DataFrame:
    """Consensus maindeck and sideboard per group under any per-deck ``weight``.

    Output: the group columns, ``decks`` (every deck of the group, zero-weight
    ones included) and the two boards as arrays of ``{name, n}``; a board
    without slots is an empty array. Boards come from the deck rows unless
    separate line tables are given.
    """
    group = group or GROUP
    boards = [b for b, lines in (("maindeck", maindeck_lines), ("sideboard", sideboard_lines)) if lines is None]
    weighted = decks.select("id", *group, weight.cast("bigint").alias("weight"), *boards)
    empty = F.array().cast("array<struct<name:string,n:bigint>>")
    counts = deck_counts(decks.select(*group), group)
    main_board = consensus_board(weighted, "maindeck", main, group, maindeck_lines).withColumnRenamed("cards", "maindeck")
    side_board = consensus_board(weighted, "sideboard", side, group, sideboard_lines).withColumnRenamed("cards", "sideboard")
    return (
        counts.join(main_board, group, "left")
        .join(side_board, group, "left")
        .select(
            *group,
            "decks",
            F.coalesce("maindeck", empty).alias("maindeck"),
            F.coalesce("sideboard", empty).alias("sideboard"),
        )
    )


def average_archetype_deck(decks: DataFrame, **kw) -> DataFrame:
    """Consensus 60 + 15 list weighting each deck by the matches it played."""
    return consensus_deck(decks, F.col("matches"), **kw)


def average_net_wins_archetype_deck(decks: DataFrame, **kw) -> DataFrame:
    """Consensus 60 + 15 list weighting each deck by ``max(wins - losses, 0)``."""
    return consensus_deck(decks, net_wins(), **kw)


def consensus_deck_uniform(decks: DataFrame, **kw) -> DataFrame:
    """Consensus 60 + 15 list with every deck weighted equally."""
    return consensus_deck(decks, F.lit(1), **kw)


def archetype_card_stats(decks: DataFrame, lines: DataFrame, archetypes: DataFrame) -> DataFrame:
    """Card statistics per archetype over the stored tables, all seasons and sources together.

    ``lines`` is a stored board table ``(deckId, n, name)``; lines whose deck
    is not stored drop out, and so do archetypes missing from ``archetypes``.
    Both sides are aggregated before the joins.
    """
    facts = decks.select(F.col("id").alias("deckId"), "archetypeId", "wins", "matches")
    stats = (
        lines.select("deckId", "n", F.col("name").alias("cardName"))
        .join(facts, "deckId")
        .groupBy("cardName", "archetypeId")
        .agg(
            F.count(F.lit(1)).alias("numDecks"),
            F.sum("n").alias("_copies"),
            F.sum("wins").alias("_wins"),
            F.sum("matches").alias("_matches"),
        )
    )
    per_archetype = decks.groupBy("archetypeId").agg(F.count(F.lit(1)).alias("_archDecks"))
    names = archetypes.select(F.col("id").alias("archetypeId"), "archetype")
    return stats.join(per_archetype, "archetypeId").join(names, "archetypeId").select(
        "cardName",
        "archetype",
        "numDecks",
        ratio("numDecks", "_archDecks").alias("avgIncludeRate"),
        ratio("_copies", "numDecks").alias("avgIncludeN"),
        F.coalesce(ratio("_wins", "_matches"), F.lit(0.0)).alias("winRate"),
        smoothed_rate("_wins", "_matches").alias("smoothWinRate"),
    )

