"""Entry point for ``python -m demandlens`` and ``spark-submit``."""

from demandlens.cli import main

if __name__ == "__main__":
    main()
