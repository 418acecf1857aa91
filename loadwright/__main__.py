"""Entry point for running the CLI with ``python -m loadwright``."""

from loadwright.cli import main

raise SystemExit(main())
