"""DuckDB statements of the queries whose result plain SQL can state, keyed by query name.

The raw inputs are expected as views named after their tables.  These are
independent statements of the same rules, used to test the Spark jobs.
"""

from __future__ import annotations

from ledgerhawk.operators import activity, blacklist, investigation, sources_check, transactions, velocity, verdicts
from ledgerhawk.plans.jobs import EXTRACT_DAY, EXTRACT_WATERMARK


def statements() -> dict[str, str]:
    facts = transactions.LOADED_TRANSACTIONS_SQL
    return {
        "load_transaction_files": facts,
        "quarantine_transaction_rows": transactions.QUARANTINED_LINES_SQL,
        "late_arrivals": transactions.LATE_ARRIVALS_SQL,
        "duplicate_deliveries": transactions.DUPLICATE_DELIVERIES_SQL,
        "file_calendar": transactions.FILE_CALENDAR_SQL,
        "load_blacklist_files": blacklist.LOADED_BLACKLIST_SQL,
        "terminal_daily_activity": activity.terminal_daily_activity_sql(facts),
        "card_daily_totals": activity.card_daily_totals_sql(facts),
        "amount_percentiles_by_oper_type": activity.amount_percentiles_sql(facts),
        "shared_passports": sources_check.SHARED_PASSPORTS_SQL,
        "shared_phones": sources_check.SHARED_PHONES_SQL,
        "dump_referential_check": sources_check.REFERENTIAL_CHECK_SQL,
        "extract_changed_clients": sources_check.extract_changed_sql(
            "client_dumps",
            "client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone, "
            "create_dt, update_dt",
            EXTRACT_DAY, EXTRACT_WATERMARK,
        ),
        "extract_changed_accounts": sources_check.extract_changed_sql(
            "account_dumps", "account AS account_num, valid_to, client, create_dt, update_dt", EXTRACT_DAY, EXTRACT_WATERMARK
        ),
        "extract_changed_cards": sources_check.extract_changed_sql(
            "card_dumps", "trim(card_num) AS card_num, account AS account_num, create_dt, update_dt",
            EXTRACT_DAY, EXTRACT_WATERMARK,
        ),
        "latest_verdicts": verdicts.LATEST_VERDICTS_SQL,
        "build_card_velocity": velocity.card_velocity_sql(facts),
        "find_compromise_points": investigation.compromise_points_sql(facts, verdicts.LATEST_VERDICTS_SQL),
    }
