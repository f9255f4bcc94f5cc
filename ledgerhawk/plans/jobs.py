"""Jobs over a folder of raw input tables.

Each function takes a SparkSession and the folder holding the raw inputs
(``transaction_feed.parquet``, ``client_dumps.parquet`` ...) and returns the
result as a DataFrame.  They are thin: the work is in ``ledgerhawk.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhawk.operators import activity, audit, branches, history, history_views, identity, investigation, rules, sources_check, transactions, velocity, verdicts
from ledgerhawk.operators.blacklist import blacklist_status as _blacklist_status
from ledgerhawk.plans.warehouse import Warehouse
from ledgerhawk.session import scratch_dir
from ledgerhawk.sources.tables import known_by, read_sources, read_table
from ledgerhawk.sources.workbooks import read_workbooks


def warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(read_sources(spark, data_dir))


# -- loading ---------------------------------------------------------------------


def load_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).facts


def quarantine_transaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).quarantine


def file_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).calendar


def load_blacklist_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).blacklist_facts


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.duplicate_deliveries(read_sources(spark, data_dir).transaction_feed)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.late_arrivals(warehouse(spark, data_dir).facts)


def feed_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    src = read_sources(spark, data_dir)
    return transactions.feed_quality(src.transaction_feed, src.card_dumps, src.terminal_snapshots)


# -- histories ----------------------------------------------------------------------


def build_client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).client_history


def build_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).account_history


def build_card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).card_history


def build_terminal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).terminal_history


def blacklist_status(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return _blacklist_status(w.blacklist_facts, w.client_history)


# -- enrichment and rules -------------------------------------------------------------


def enrich_transactions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).enriched


def _default_cutoff():
    return rules.cutoff_literal(rules.DEFAULT_CUTOFF)


def fraud_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return rules.fraud_labels(w.enriched, _default_cutoff())


def fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return rules.fraud_report(w.enriched, _default_cutoff())


def fraud_report_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return rules.fraud_report_spec(w.enriched, _default_cutoff(), 4)


def fraud_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.fraud_passport(warehouse(spark, data_dir).enriched, _default_cutoff())


def fraud_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.fraud_contract(warehouse(spark, data_dir).enriched, _default_cutoff())


def fraud_city_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return rules.city_hops(w.enriched)


def fraud_amount_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return rules.amount_guesses(w.enriched)


def fraud_city_hop_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return rules.city_hop_spec_flags(w.enriched)


def fraud_amount_guess_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return rules.amount_guesses_spec(w.enriched, 4)


def transaction_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return rules.transaction_neighbours(w.enriched)


# -- activity -----------------------------------------------------------------------


def terminal_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.terminal_daily_activity(warehouse(spark, data_dir).facts)


def card_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.card_daily_totals(warehouse(spark, data_dir).facts)


def reject_rate_by_terminal_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.reject_rate_by_terminal_type(warehouse(spark, data_dir).enriched)


def hourly_city_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.hourly_city_volume(warehouse(spark, data_dir).enriched)


def expired_documents_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.expired_documents_usage(warehouse(spark, data_dir).enriched)


def client_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.client_monthly_summary(warehouse(spark, data_dir).enriched)


def blacklisted_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.blacklisted_active_clients(warehouse(spark, data_dir).enriched)


def accounts_expiring_soon(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return activity.accounts_expiring_soon(w.account_history, w.enriched)


def top_cards_by_spend_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.top_cards_by_spend_per_city(warehouse(spark, data_dir).enriched)


def amount_percentiles_by_oper_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.amount_percentiles(warehouse(spark, data_dir).facts)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_amount_quantiles(warehouse(spark, data_dir).facts)


def approx_distinct_cards_per_terminal_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_distinct_cards_per_terminal_day(warehouse(spark, data_dir).facts)


def approx_distinct_clients_per_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_distinct_clients_per_city_day(warehouse(spark, data_dir).enriched)


def approx_heavy_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.heavy_terminals(warehouse(spark, data_dir).facts)


# -- labelled transactions ----------------------------------------------------------


def _labelled(w: Warehouse) -> DataFrame:
    """The enriched transactions that meet a coded rule."""
    return rules.label(w.enriched, _default_cutoff()).where(F.col("rule").isNotNull())


def client_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return _labelled(w).where(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("labelled"),
        *[F.count(F.when(F.col("rule") == r, 1)).alias(r.lower()) for r in ("R1", "R2", "R3", "R4")],
        F.min("trans_date").alias("first_event"),
        F.max("trans_date").alias("last_event"),
        F.sum("amt").cast("decimal(19,2)").alias("amount"),
    )


def fraud_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return _labelled(w).groupBy(F.to_date("trans_date").alias("day"), "terminal_city", "rule").agg(
        F.count(F.lit(1)).alias("labelled")
    )


def city_hop_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return rules.city_hops(w.enriched).groupBy("terminal_city", "next_city").agg(
        F.count(F.lit(1)).alias("hops"), F.count_distinct("client_id").alias("clients")
    )


def top_terminals_by_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    per = (
        _labelled(w)
        .where(F.col("terminal").isNotNull())
        .groupBy("terminal").agg(F.count(F.lit(1)).alias("labelled"))
    )
    # One row per terminal after the partial aggregation; the ranking is over terminals only.
    rank = F.row_number().over(Window.orderBy(F.col("labelled").desc(), F.col("terminal").asc()))
    return per.withColumn("rank", rank).where(F.col("rank") <= 10).select("rank", "terminal", "labelled")


# -- sources and histories views -----------------------------------------------------


def shared_passports(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources_check.shared_passports(read_sources(spark, data_dir).client_dumps)


def shared_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources_check.shared_phones(read_sources(spark, data_dir).client_dumps)


def client_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.identity_clusters(read_sources(spark, data_dir).client_dumps)


def dump_referential_check(spark: SparkSession, data_dir: str) -> DataFrame:
    src = read_sources(spark, data_dir)
    return sources_check.referential_check(src.client_dumps, src.account_dumps, src.card_dumps)


def detect_deleted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    src = read_sources(spark, data_dir)
    return sources_check.deleted_keys(src.client_dumps, src.account_dumps, src.card_dumps, src.terminal_snapshots)


def snapshot_diff_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources_check.snapshot_diff(read_sources(spark, data_dir).terminal_snapshots)


EXTRACT_DAY = "2025-03-10"
EXTRACT_WATERMARK = "2025-03-09 00:00:00"


def extract_changed_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["client_id", "last_name", "first_name", "patronymic", "date_of_birth", "passport_num",
            "passport_valid_to", "phone", "create_dt", "update_dt"]
    return sources_check.extract_changed_rows(read_sources(spark, data_dir).client_dumps, EXTRACT_DAY, EXTRACT_WATERMARK, cols)


def extract_changed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [F.col("account").alias("account_num"), "valid_to", "client", "create_dt", "update_dt"]
    return sources_check.extract_changed_rows(read_sources(spark, data_dir).account_dumps, EXTRACT_DAY, EXTRACT_WATERMARK, cols)


def extract_changed_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [F.trim("card_num").alias("card_num"), F.col("account").alias("account_num"), "create_dt", "update_dt"]
    return sources_check.extract_changed_rows(read_sources(spark, data_dir).card_dumps, EXTRACT_DAY, EXTRACT_WATERMARK, cols)


def clients_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_views.clients_as_of(warehouse(spark, data_dir).client_history)


def current_card_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return history_views.current_card_directory(w.card_history, w.account_history, w.client_history)


def client_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_views.client_attribute_changes(warehouse(spark, data_dir).client_history)


def terminal_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_views.terminal_moves(warehouse(spark, data_dir).terminal_history)


def unknown_card_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return history_views.unknown_card_transactions(w.facts, w.card_history, w.src.card_dumps)


def unknown_terminal_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return history_views.unknown_terminal_transactions(w.facts, w.terminal_history, w.src.terminal_snapshots)


def advance_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    maxima = {
        spec.source: history.dump_watermark(dump, w.calendar, spec)
        for spec, dump in (
            (history.CLIENTS, w.src.client_dumps),
            (history.ACCOUNTS, w.src.account_dumps),
            (history.CARDS, w.src.card_dumps),
        )
    }
    return history_views.final_watermarks(maxima, w.facts, w.blacklist_facts)


# -- verdicts ------------------------------------------------------------------------


def latest_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.latest_verdicts(read_sources(spark, data_dir).analyst_verdicts)


def rule_precision_vs_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return verdicts.rule_precision(rules.label(w.enriched, _default_cutoff()), verdicts.latest_verdicts(w.src.analyst_verdicts))


def missed_fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    flagged = (
        rules.fraud_labels(w.stored_enriched, _default_cutoff()).select("trans_id")
        .unionByName(rules.city_hop_spec_flags(w.stored_enriched).select("trans_id"))
        .unionByName(rules.amount_guesses_spec(w.stored_enriched, 4).select("trans_id"))
        .distinct()
    )
    return verdicts.missed_fraud(w.stored_enriched, verdicts.latest_verdicts(w.src.analyst_verdicts), flagged)


def build_fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysts' worklist: each client's findings, judged at their own time, as cases with their review state."""
    w = warehouse(spark, data_dir)
    findings = rules.label(w.enriched, F.col("trans_date")).where(F.col("rule").isNotNull())
    return investigation.fraud_cases(findings, verdicts.latest_verdicts(w.src.analyst_verdicts))


def find_compromise_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminals where the data of cards that were defrauded later may have been stolen."""
    w = warehouse(spark, data_dir)
    return investigation.compromise_points(w.facts, verdicts.latest_verdicts(w.src.analyst_verdicts))


def build_card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's card and terminal record as known at that moment, for scoring without hindsight."""
    w = warehouse(spark, data_dir)
    return velocity.card_velocity(w.stored_facts, w.src.analyst_verdicts)


# -- branch workbooks ---------------------------------------------------------------------


def _read_branch_files(spark: SparkSession, data_dir: str, table: str, columns: int, folder: str) -> DataFrame:
    """Reads workbooks once: their rows go to ``folder``/sheets, and the paths of unreadable ones to ``folder``/unreadable."""
    read_workbooks(read_table(spark, data_dir, table), columns).write.parquet(f"{folder}/sheets")
    sheets = spark.read.parquet(f"{folder}/sheets")
    sheets.where("problem is not null").select("path", "problem").write.parquet(f"{folder}/unreadable")
    return sheets


def load_branch_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the branches' terminal workbooks into one table and reads it back."""
    folder = scratch_dir(spark, "branch-terminals")
    branches.branch_terminals(_read_branch_files(spark, data_dir, "terminal_workbooks", 4, folder)).write.parquet(f"{folder}/terminals")
    return spark.read.parquet(f"{folder}/terminals")


def reconcile_branch_blacklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The branches' blacklisted passports, which of them the central blacklist lacks, and their use since."""
    sheets = _read_branch_files(spark, data_dir, "blacklist_workbooks", 2, scratch_dir(spark, "branch-blacklists"))
    w = warehouse(spark, data_dir)
    return branches.reconcile_blacklists(branches.branch_blacklist(sheets), w.src.passport_blacklist, w.src.client_dumps, w.enriched)


# -- audits ------------------------------------------------------------------------------


def audit_history_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose history disagrees with the last read of its source after all daily runs."""
    w = warehouse(spark, data_dir)
    dumps = (
        (history.CLIENTS, w.client_history, w.src.client_dumps),
        (history.ACCOUNTS, w.account_history, w.src.account_dumps),
        (history.CARDS, w.card_history, w.src.card_dumps),
    )
    drift = audit.history_drift("terminals", w.terminal_history, history.TERMINAL_KEY, history.TERMINAL_ATTRS, audit.last_snapshot(w.src.terminal_snapshots))
    for spec, versions, dump in dumps:
        drift = drift.unionByName(audit.history_drift(spec.source, versions, spec.key, spec.attr_names, audit.last_dump(dump, spec)))
    return drift


def explain_report_changes(spark: SparkSession, data_dir: str, as_of: str = "2025-03-05") -> DataFrame:
    """How the fraud report known at the end of ``as_of`` differs from today's view of the same transactions."""
    src = read_sources(spark, data_dir)
    now, then = Warehouse(src), Warehouse(known_by(src, as_of))
    in_time = F.col("trans_date") < F.date_add(F.lit(as_of).cast("date"), 1).cast("timestamp_ntz")
    labels = [rules.label(w.enriched, F.col("trans_date")).where(F.col("rule").isNotNull() & in_time) for w in (then, now)]
    return audit.changed_findings(*labels, then.facts.where(in_time))


# -- daily load and the fraud mart ------------------------------------------------------


def _run_store(spark: SparkSession, name: str):
    from ledgerhawk.plans import daily
    from ledgerhawk.session import scratch_dir

    return daily.Store(spark, scratch_dir(spark, name))


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every business day through the daily load; one summary row per run."""
    from ledgerhawk.plans import daily

    store = _run_store(spark, "daily-load")
    daily.run_all(read_sources(spark, data_dir), store)
    return daily.run_summary(store)


def accumulate_fraud_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerhawk.plans import daily

    store = _run_store(spark, "fraud-mart")
    daily.run_all(read_sources(spark, data_dir), store)
    return daily.read_mart(store)


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the daily loads three times, restart from storage each time, and return the final mart."""
    from ledgerhawk.plans import daily

    store = _run_store(spark, "resume")
    days = [r.business_day for r in daily.business_calendar(read_sources(spark, data_dir))]
    stops = {(days[len(days) // 3], "history/clients"), (days[(2 * len(days)) // 3], "watermarks"), (days[-1], "mart")}

    def stop_once(step, day):
        if (day, step) in stops:
            stops.discard((day, step))
            raise daily.StopRequested(f"stopped after {step} on {day}")

    while True:
        try:
            # Each attempt starts again from what is in storage only.
            daily.run_all(read_sources(spark, data_dir), daily.Store(spark, store.root), hook=stop_once)
            break
        except daily.StopRequested:
            continue
    return daily.read_mart(store)


def export_fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fraud mart as headed text, one folder per report day, and read the export back.

    The mart's rows are computed in one pass (:func:`fraud_mart_rows`), which
    equals the state the daily runs accumulate.
    """
    from ledgerhawk.session import scratch_dir
    from ledgerhawk.sources import text_files

    out = scratch_dir(spark, "fraud-export")
    text_files.export_report(fraud_mart_rows(warehouse(spark, data_dir)), out)
    return text_files.read_exported_report(spark, out)


def card_spend_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each transaction is for its own card (amount, city, hour), without labels."""
    from ledgerhawk.operators import anomaly

    w = warehouse(spark, data_dir)
    return anomaly.card_spend_anomaly(w.facts, w.terminal_history)


def fraud_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fraud score for every loaded transaction, learned from the standing verdicts, each row held out of its model."""
    from ledgerhawk.operators import anomaly, scoring

    w = warehouse(spark, data_dir)
    standing = verdicts.latest_verdicts(w.src.analyst_verdicts).join(w.stored_facts.select("trans_id"), "trans_id", "left_semi")
    labels = standing.where(F.col("verdict").isin("fraud", "legit")).select(
        "trans_id", (F.col("verdict") == "fraud").cast("double").alias("label")
    )
    feats = scoring.transaction_features(w.stored_enriched, anomaly.card_spend_anomaly(w.stored_facts, w.terminal_history))
    from ledgerhawk.session import scratch_dir

    out = scratch_dir(spark, "fraud-scores")
    scoring.cross_fitted_scores(feats, labels).write.parquet(out)
    return spark.read.parquet(out)


def fraud_mart_rows(w: Warehouse) -> DataFrame:
    """The mart's content computed in one pass: the coded report judging documents at each row's own time."""
    return rules.fraud_report(w.enriched, F.col("trans_date"))


def daily_fraud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = fraud_mart_rows(warehouse(spark, data_dir))
    return rows.groupBy(F.to_date("event_dt").alias("event_day"), "event_type").agg(F.count(F.lit(1)).alias("events"))
