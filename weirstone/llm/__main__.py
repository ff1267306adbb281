"""Run one corpus operator: ``python -m weirstone.llm QUERY --data FOLDER --output FOLDER``."""

import inspect
from collections.abc import Sequence

from weirstone.llm import queries
from weirstone.llm.command import build_job_parser, write_result


def main(arguments: Sequence[str] | None = None) -> None:
    defined_names = [
        name
        for name, member in vars(queries).items()
        if inspect.getmodule(member) is queries
    ]
    parser = build_job_parser(__doc__)
    parser.add_argument(
        "query", choices=[name for name in defined_names if not name.startswith("_")]
    )
    options = parser.parse_args(arguments)
    write_result(getattr(queries, options.query), options)


if __name__ == "__main__":
    main()
