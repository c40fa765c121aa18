"""Entry point for ``python -m visitlens`` and ``spark-submit``."""

from visitlens.cli import main

if __name__ == "__main__":
    main()
