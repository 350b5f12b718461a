"""Command line: run one question or job over a folder of source tables.

    python -m cinelake title_mix /data/catalogue min_votes=1000
    python -m cinelake prepare_all /data/catalogue out=/data/marts
    python -m cinelake people_leaderboard /data/catalogue role=Directors n=20 --write /data/reports/leaders

Parameters are ``name=value`` pairs (numbers are parsed, ``a,b`` becomes a
list, ``none`` is None). Without ``--write`` the first rows are printed;
with it, the whole result is written as Parquet to that folder (which must not
exist yet).
"""

from __future__ import annotations

import argparse
import inspect

from cinelake import queries
from cinelake.session import get_session


def _value(text: str):
    if text.lower() == "none":
        return None
    if "," in text:
        return [_value(t) for t in text.split(",") if t]
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def available() -> list[str]:
    return sorted(n for n, f in vars(queries).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == queries.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cinelake", description="Run a catalogue question or job.")
    parser.add_argument("query", choices=available())
    parser.add_argument("root", help="folder holding <table>.parquet source tables")
    parser.add_argument("params", nargs="*", help="name=value parameters of the question")
    parser.add_argument("--write", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.params)
    spark = get_session()
    df = getattr(queries, args.query)(spark, args.root, **{k: _value(v) for k, v in params.items()})
    if args.write:
        df.write.mode("errorifexists").parquet(args.write)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
