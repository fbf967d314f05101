"""Entry point for ``python -m riskframe`` and ``spark-submit riskframe/__main__.py``."""

from riskframe.cli import main

if __name__ == "__main__":
    main()
