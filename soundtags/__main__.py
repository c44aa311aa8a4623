"""Command line for the batch jobs.

    python -m soundtags clean          --tables DIR --out PATH
    python -m soundtags featurize      --audio DIR --out PATH
    python -m soundtags train          --tables DIR [--model PATH]
    python -m soundtags batch-predict  --input CSV --model PATH --output PATH
                                       [--labels FILE] [--threshold 0.2] [--top-k 5]
    python -m soundtags reports        --predictions CSV --out DIR
    python -m soundtags profile        --tables DIR
    python -m soundtags cooccurrence   --tables DIR [--limit 10]

Each command starts (or joins) a Spark session; outputs that are folders are
overwritten.
"""

from __future__ import annotations

import argparse

from soundtags.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="soundtags")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("clean", help="write the clean training table")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("featurize", help="write the feature table of a folder of WAV files")
    p.add_argument("--audio", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("train", help="train, evaluate and save the per-label forests")
    p.add_argument("--tables", required=True)
    p.add_argument("--model")

    p = sub.add_parser("batch-predict", help="score a header CSV into the prediction table")
    p.add_argument("--input", required=True)
    p.add_argument("--model", required=True)
    p.add_argument("--labels")
    p.add_argument("--output", required=True)
    p.add_argument("--threshold", type=float, default=0.2)
    p.add_argument("--top-k", type=int, default=5)

    p = sub.add_parser("reports", help="write the three dashboard reports from predictions")
    p.add_argument("--predictions", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("profile", help="print the clean table's profile")
    p.add_argument("--tables", required=True)

    p = sub.add_parser("cooccurrence", help="print the most frequent consensus label pairs")
    p.add_argument("--tables", required=True)
    p.add_argument("--limit", type=int, default=10)

    args = parser.parse_args(argv)
    spark = build_session(f"soundtags-{args.command}")

    if args.command == "clean":
        from soundtags.plans.clean import build_clean_dataset

        build_clean_dataset(spark, args.tables, args.out)
        print(args.out)
    elif args.command == "featurize":
        from soundtags.plans.audio import featurize_folder

        featurize_folder(spark, args.audio, args.out)
        print(args.out)
    elif args.command == "train":
        from soundtags.plans.training import train_multilabel_model

        train_multilabel_model(spark, args.tables, args.model).show(truncate=False)
    elif args.command == "batch-predict":
        from soundtags.plans.training import run_batch_predict

        print(run_batch_predict(spark, args.input, args.model, args.output, args.labels, args.threshold, args.top_k))
    elif args.command == "reports":
        from soundtags.plans.predictions import reports_from_csv

        reports_from_csv(spark, args.predictions, args.out).show(100, truncate=False)
    elif args.command == "profile":
        from soundtags.plans.clean import profile_dataset

        profile_dataset(spark, args.tables).show(200, truncate=False)
    elif args.command == "cooccurrence":
        from soundtags.plans.consensus import consensus_cooccurrence

        consensus_cooccurrence(spark, args.tables, args.limit).show(truncate=False)


if __name__ == "__main__":
    main()
