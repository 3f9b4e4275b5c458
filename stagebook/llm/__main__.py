"""Run a corpus query from the command line: ``python -m stagebook.llm <query> <data folder> [options]``."""

from stagebook.cli import main
from stagebook.llm import queries
from stagebook.registry import collect_queries

if __name__ == "__main__":
    main(commands=collect_queries(queries))
