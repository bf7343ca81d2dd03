"""CLI entry point. Run with ``python -m funnelmill``, or pass this file to ``spark-submit``."""

from funnelmill.cli import main

if __name__ == "__main__":
    main()
