"""Run a corpus query on a directory of tables: ``python -m chatdigest.llm line_dedup data out/lines``."""

import argparse
import inspect

from chatdigest.llm import queries
from chatdigest.session import get_session

if __name__ == "__main__":
    members = inspect.getmembers(queries, inspect.isfunction)
    runnable = {
        name: func
        for name, func in members
        if [*inspect.signature(func).parameters] == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(
        prog="chatdigest.llm", description="Run a corpus query and write its result."
    )
    parser.add_argument("query", choices=list(runnable))
    parser.add_argument("data", help="folder with the input tables as <name>.parquet")
    parser.add_argument("output", help="new folder to write to")
    options = parser.parse_args()
    runnable[options.query](get_session(), options.data).write.parquet(options.output)
