"""Entry point for ``python -m scanwise``."""

from scanwise.cli import main

raise SystemExit(main())
