"""Entry point for ``python -m drawledger`` and spark-submit."""

from drawledger.cli import main

if __name__ == "__main__":
    main()
