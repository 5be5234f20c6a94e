"""Command-line entry points: each job takes an input folder of tables and an output folder.

    python -m tessera.cli <job> --input <tables folder> --output <output folder> [options]

Jobs:
    trade-ingest        fetch payloads -> date-partitioned trade store (resumes on rerun)
    trade-merge         fetch payloads -> keyed trade store (first fetch wins)
    trade-stream-ingest fetch payloads as a stream -> deduplicated store (+ quarantine)
    trade-relay         live messages as a stream -> keyed records (+ quarantine)
    store-compact       the trade store at --output: small files of each day -> few
    minute-bars         live messages as a stream -> one-minute bars
    spam-filter         mail lines as a stream, with the model at --model -> predictions (+ quarantine)
    anomaly-detector    card observations -> fitted parameters and best threshold
    fraud-alerts        card observations -> suspicious unlabelled ones (+ those that can't be scored)
    plan-projection     savings plans -> capital at retirement and at the end
    user-feed-export    users and posts -> JSON lines, one document per user
    spam-classifier     mail lines -> fitted model, predictions and split sizes
    binary-logistic     tumour samples -> fitted model and curve areas
    binary-forest       tumour samples -> tuned forest and held-out metrics
    multiclass-forest   flower samples -> tuned forest and held-out metrics
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from tessera.session import build_session, use_utc
from tessera.sources.tables import read_table


def _write(df, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def _trade_ingest(spark, a):
    from tessera.plans.fetch_trades import ingest_fetches
    ingest_fetches(spark, read_table(spark, a.input, "trade_fetches"), a.output)


def _trade_merge(spark, a):
    from tessera.plans.fetch_trades import merge_fetches
    merge_fetches(spark, read_table(spark, a.input, "trade_fetches"), a.output)


def _trade_stream_ingest(spark, a):
    from tessera.sources.streams import stream_table
    from tessera.streaming import ingest
    ingest.start_ingest(spark, stream_table(spark, a.input, "trade_fetches"),
                        f"{a.output}/store", f"{a.output}/quarantine",
                        f"{a.output}/_checkpoint", available_now=a.once).awaitTermination()


def _trade_relay(spark, a):
    from tessera.sources.streams import stream_table
    from tessera.streaming import relay
    options = json.loads(a.sink_options) if a.sink_options else {}
    to_kafka = a.sink_format == "kafka"
    relay.start_relay(spark, stream_table(spark, a.input, "trade_messages"), None if to_kafka else f"{a.output}/relay",
                      f"{a.output}/_checkpoint", sink_format=a.sink_format, sink_options=options,
                      quarantine=f"{a.output}/quarantine" if to_kafka else None, available_now=a.once).awaitTermination()


def _store_compact(spark, a):
    from tessera.functions.trades import STORE_KEY, STORE_SCHEMA
    from tessera.sources import snapshots
    changed = snapshots.compact(spark, a.output, STORE_SCHEMA, STORE_KEY)
    print(f"{changed} days merged; files that may be deleted once no older reader is left:")
    print(*snapshots.replaced_files(spark, a.output), sep="\n")


def _minute_bars(spark, a):
    from tessera.sources.streams import stream_table
    from tessera.streaming import bars
    q = bars.start_bars(spark, stream_table(spark, a.input, "trade_messages"), f"{a.output}/bars",
                        f"{a.output}/_checkpoint", available_now=a.once)
    q.awaitTermination()


def _anomaly(spark, a):
    from tessera.plans.anomaly import detect
    result = detect(spark, read_table(spark, a.input, "txn_observations"))
    _write(result.params, f"{a.output}/params")
    _write(result.best, f"{a.output}/best")


def _fraud_alerts(spark, a):
    from tessera.plans.anomaly import report_suspects
    report_suspects(spark, read_table(spark, a.input, "txn_observations"), a.output)


def _spam_filter(spark, a):
    from tessera.sources.streams import stream_table
    from tessera.streaming.spam_filter import start_filter
    if not a.model:
        raise SystemExit("spam-filter needs --model, the folder of a model that spam-classifier saved")
    start_filter(spark, stream_table(spark, a.input, "mail_lines"), a.model, f"{a.output}/lines",
                 f"{a.output}/_checkpoint", available_now=a.once).awaitTermination()


def _plan_projection(spark, a):
    from tessera.plans.retirement import plan_projection_job
    _write(plan_projection_job(spark, a.input), a.output)


def _user_feed(spark, a):
    from tessera.plans.feeds import export_user_feeds
    export_user_feeds(spark, a.input, a.output)


def _spam(spark, a):
    from tessera.plans.mail import train_spam_classifier
    run = train_spam_classifier(read_table(spark, a.input, "mail_lines"), f"{a.output}/model")
    _write(run.predictions, f"{a.output}/predictions")
    spark.createDataFrame([(run.train_rows, run.test_rows)], "train_rows long, test_rows long") \
        .write.json(f"{a.output}/split_sizes")


def _logistic(spark, a):
    from tessera.plans.classify import run_logistic, tumor_rows
    run = run_logistic(tumor_rows(read_table(spark, a.input, "tumor_samples")), f"{a.output}/model",
                       reg_param=a.reg_param)
    _write(run.summary, f"{a.output}/summary")


def _forest(table: str):
    def job(spark, a):
        from tessera.plans import classify as c
        if table == "tumor_samples":
            rows = c.tumor_rows(read_table(spark, a.input, table))
            run = c.run_tuned_forest(rows, c.FOREST_TEST_SHARE, c.TUMOR_VALIDATION_SHARE,
                                     f"{a.output}/model")
        else:
            rows = c.flower_rows(read_table(spark, a.input, table))
            run = c.run_tuned_forest(rows, c.FOREST_TEST_SHARE, c.FLOWER_VALIDATION_SHARE,
                                     f"{a.output}/model")
        _write(run.summary, f"{a.output}/summary")
    return job


JOBS = {
    "trade-ingest": _trade_ingest,
    "trade-merge": _trade_merge,
    "trade-stream-ingest": _trade_stream_ingest,
    "trade-relay": _trade_relay,
    "store-compact": _store_compact,
    "minute-bars": _minute_bars,
    "spam-filter": _spam_filter,
    "anomaly-detector": _anomaly,
    "fraud-alerts": _fraud_alerts,
    "plan-projection": _plan_projection,
    "user-feed-export": _user_feed,
    "spam-classifier": _spam,
    "binary-logistic": _logistic,
    "binary-forest": _forest("tumor_samples"),
    "multiclass-forest": _forest("flower_samples"),
}


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", required=True, help="folder for the job's results")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    parser.add_argument("--once", action="store_true",
                        help="streaming jobs: process what is available now, then stop")
    parser.add_argument("--sink-format", default="parquet", help="trade-relay record sink format")
    parser.add_argument("--sink-options", default=None, help="trade-relay sink options as JSON")
    parser.add_argument("--model", default=None, help="spam-filter: folder of the saved model")
    parser.add_argument("--reg-param", type=float, default=0.0, help="logistic regularization")
    args = parser.parse_args(argv)
    if spark is None:
        spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    use_utc(spark)
    JOBS[args.job](spark, args)


if __name__ == "__main__":
    main()
