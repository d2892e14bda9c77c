"""Shared command-line plumbing."""

from __future__ import annotations

import argparse

from pyspark.errors import AnalysisException

from demandcast.session import build_session


def parser(description: str) -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(description=description)
    p.add_argument("--master", default=None, help="Spark master; taken from spark-submit if omitted")
    return p


def session(args, name: str):
    return build_session(name, master=args.master)


def run_cli(main_body) -> None:
    """Run a job's body; an output that already exists ends the job with a short
    message instead of a stack trace."""
    try:
        main_body()
    except AnalysisException as exc:
        if "PATH_ALREADY_EXISTS" not in str(exc) and "already exists" not in str(exc):
            raise
        raise SystemExit("an output already exists; "
                         "pass --overwrite to replace it") from None
