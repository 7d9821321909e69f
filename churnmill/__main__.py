"""Entry point for ``python -m churnmill`` and ``spark-submit``."""

from churnmill.cli import main

if __name__ == "__main__":
    main()
