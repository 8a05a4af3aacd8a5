"""CLI entry point for ``python -m faturix`` and ``spark-submit``."""

from faturix.cli import main

raise SystemExit(main())
