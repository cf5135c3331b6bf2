"""Floor vote reports at the roll call and measure level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    char,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    lit,
    lpad,
    max_by,
    row_number,
    rpad,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from quorate.functions.ratios import percent
from quorate.functions.text import first_matching_label
from quorate.functions.votes import (
    ABSENT,
    ABSTAINED,
    NO,
    YES,
    is_absent,
    is_defeat,
    vote_sign,
    yes_no_counts,
    is_yes_or_no,
)
from quorate.operators.ordered import (
    with_row_number,
    with_previous_row,
    with_range_bucket,
)
from quorate.operators.skew import has_hot_key, join_skewed
from quorate.schemas import PERSON, ROLL_CALL
from quorate.session import materialize

# Single-character codes used in the vote matrix.
VOTE_CODES = {"Y": YES, "N": NO, "B": ABSTAINED, "X": ABSENT}
OTHER_VOTE = "O"
NO_BALLOT = "-"


def roll_call_tallies(ballots: DataFrame) -> DataFrame:
    """Compute each roll call's vote counts, margin and rank by absolute margin within the chamber.

    Ranks come from a cumulative sum over a histogram of margins, whose size is bounded by the chamber's
    seat count, so no task has to sort all of a chamber's roll calls.
    """
    vote_counts = ballots.groupBy(*ROLL_CALL).agg(
        *yes_no_counts(),
        count_if(col("vote") == ABSTAINED).alias("n_abstain"),
        count_if(is_absent()).alias("n_absent"),
        count_if(~col("vote").isin(*VOTE_CODES.values())).alias("n_other"),
    )
    margin = col("n_yes") - col("n_no")
    tallies = materialize(vote_counts, "tallies").withColumns(
        {"margin": margin, "gap": F.abs(margin)}
    )
    n_closer = F.sum("count").over(
        Window.partitionBy("chamber_id").orderBy("gap")
    ) - col("count")
    ranks = (
        tallies.groupBy("chamber_id", "gap")
        .count()
        .withColumn("closeness_rank", n_closer + 1)
    )
    ranked = join_skewed(tallies, ranks, ["chamber_id", "gap"], spread_by=ROLL_CALL)
    return ranked.select(*vote_counts.columns, "margin", "closeness_rank")


def vote_switches(ballots: DataFrame) -> DataFrame:
    """Find ballots where a member switched between yes and no on the same measure."""
    measure_key = ["chamber_id", "measure_id"]
    order_cols = ["vote_date", "roll_no"]
    # Bucket by day only when the measure is a hot key.
    range_bucket = when(has_hot_key(ballots, measure_key), col("vote_date"))
    yes_no_votes = ballots.filter(is_yes_or_no()).select(
        *ROLL_CALL, "member", "vote", range_bucket.alias("stretch")
    )
    return (
        with_previous_row(yes_no_votes, [*measure_key, "member"], order_cols)
        .filter(col("vote") != col("previous.vote"))
        .select(
            *ROLL_CALL,
            "member",
            "vote",
            col("previous.vote_date").alias("previous_date"),
            col("previous.roll_no").alias("previous_roll_no"),
        )
    )


def matrix_legend(ballots: DataFrame) -> DataFrame:
    """Assign each voter a 1-based ``position`` among the ``width`` columns of their chamber's vote matrix."""
    keys, order_cols = ["chamber_id"], ["member"]
    numbered = with_row_number(
        with_range_bucket(ballots.select(*PERSON).distinct(), keys, order_cols),
        keys,
        order_cols,
    )
    position = col("position").cast("int")
    width = col("group_size").cast("int").alias("width")
    return numbered.select("chamber_id", position, "member", width)


def vote_matrix(ballots: DataFrame, legend: DataFrame) -> DataFrame:
    """Encode each roll call as a ``codes`` string with one character per voter in the legend."""
    code = first_matching_label(
        {letter: col("vote") == vote for letter, vote in VOTE_CODES.items()}, OTHER_VOTE
    )
    # Pack the position and vote code into one integer that sorts by position.
    packed_cell = shiftleft("position", 8) + F.ascii(code)
    matrix_rows = (
        join_skewed(ballots, legend, PERSON, spread_by=ROLL_CALL)
        .groupBy(*ROLL_CALL, "width")
        .agg(sort_array(collect_list(packed_cell)).alias("cells"))
    )

    def decode_and_pad(packed: Column, index: Column) -> Column:
        prev_position = coalesce(shiftright(get("cells", index - 1), 8), lit(0))
        return lpad(char(packed), shiftright(packed, 8) - prev_position, NO_BALLOT)

    codes = array_join(transform("cells", decode_and_pad), "")
    return matrix_rows.select(
        *ROLL_CALL, rpad(codes, col("width"), NO_BALLOT).alias("codes")
    )


def measure_histories(results: DataFrame) -> DataFrame:
    """Summarize each measure's roll calls, using the most recently loaded outcome of each."""
    dedup_window = Window.partitionBy(*ROLL_CALL).orderBy(desc("loaded_at"), "outcome")
    latest_results = results.withColumn(
        "place", row_number().over(dedup_window)
    ).filter(col("place") == 1)
    histories = latest_results.groupBy("chamber_id", "measure_id").agg(
        count("*").alias("n_roll_calls"),
        F.min("vote_date").alias("first_date"),
        F.max("vote_date").alias("last_date"),
        count_if(is_defeat()).alias("n_defeats"),
        max_by("outcome", struct("vote_date", "roll_no")).alias("final_outcome"),
    )
    return histories.withColumn(
        "revived", (col("n_defeats") > 0) & ~is_defeat("final_outcome")
    )


def pivotal_votes(ballots: DataFrame) -> DataFrame:
    """Count the outcomes each member could have flipped by switching sides. A roll call passes if yes exceeds no."""
    yes_no_votes = ballots.filter(is_yes_or_no()).select(
        *ROLL_CALL, "member", vote_sign().alias("side")
    )
    margin = col("margin")
    is_pivotal = (margin > 0) != (margin - 2 * col("side") > 0)
    return (
        yes_no_votes.withColumn(
            "margin", F.sum("side").over(Window.partitionBy(*ROLL_CALL))
        )
        .groupBy(*PERSON)
        .agg(
            count("*").alias("n_votes"),
            count_if(is_pivotal & (margin > 0)).alias("n_carried"),
            count_if(is_pivotal & (margin <= 0)).alias("n_blocked"),
        )
        .withColumn(
            "pivotal_pct", percent(col("n_carried") + col("n_blocked"), col("n_votes"))
        )
    )
