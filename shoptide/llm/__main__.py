"""Run one corpus query: ``python -m shoptide.llm QUERY --input FOLDER [--output FOLDER]``."""

import argparse
import inspect
from collections.abc import Sequence

from shoptide.llm import queries
from shoptide.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv`` or on the command line, and print the result or write it to Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m shoptide.llm", description=queries.__doc__
    )
    commands = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            description = inspect.getdoc(query).replace("``", "")
            command = commands.add_parser(
                name, help=description.partition("\n")[0], description=description
            )
            command.add_argument(
                "--input", required=True, help="folder of the corpus tables"
            )
            command.add_argument(
                "--output",
                help="new folder for the result as Parquet (default: print some rows)",
            )
            if "files" in inspect.signature(query).parameters:
                command.add_argument(
                    "--files",
                    help="new folder for the files that it writes (default: scratch space)",
                )
            command.set_defaults(query=query)
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output_dir = options.pop("output")
    result = query(
        build_session(f"shoptide {query.__name__}"), options.pop("input"), **options
    )
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show()


if __name__ == "__main__":
    main()
