"""Jobs read the transaction files no more often than they have to, and don't shuffle transactions to meet small tables."""

from pyspark.sql import functions as F

from ledgerhawk.plans import jobs


def test_terminals_are_broadcast(spark, sf0001):
    plan = jobs.enrich_transactions_as_of(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    terminal_join = [line for line in plan.splitlines() if "Join" in line and "[_term#" in line]
    assert terminal_join and all("BroadcastHashJoin" in line for line in terminal_join)


def test_jobs_with_several_passes_store_the_transactions_first(spark, sf0001):
    for job in (jobs.build_card_velocity, jobs.missed_fraud_cases):
        assert not [f for f in job(spark, sf0001).inputFiles() if "transaction_feed" in f]


def test_profiles_count_each_labelled_transaction_once(spark, sf0001):
    profile = jobs.client_fraud_profile(spark, sf0001)
    assert profile.agg(F.sum("labelled")).first()[0] == jobs.fraud_labels(spark, sf0001).where("client_id is not null").count()


def test_labels_shuffle_transactions_by_client_once(spark, sf0001):
    plan = jobs.fraud_labels(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert len([line for line in plan.splitlines() if "Exchange hashpartitioning(client_id#" in line and "_bucket#" in line]) == 1
