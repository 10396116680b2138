"""Entry point for ``python -m tillwatch.llm``, with one subcommand per corpus query."""

from tillwatch.cli import main, build_query_parser, discover_queries
from tillwatch.llm import queries

if __name__ == "__main__":
    main(
        parser=build_query_parser(
            discover_queries(queries),
            "tillwatch.llm",
            "Prepare a text corpus for training.",
        )
    )
