"""Entry point for ``python -m scanwise.llm``."""

from scanwise.llm.cli import main

main()
