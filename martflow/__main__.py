"""Entry point for ``python -m martflow`` and ``spark-submit martflow/__main__.py``."""

from martflow.cli import main

if __name__ == "__main__":
    main()
