"""Entry point for ``python -m reelmine`` and spark-submit."""

from reelmine.cli.main import main

if __name__ == "__main__":
    main()
