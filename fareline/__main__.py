"""Entry point for ``python -m fareline``."""

from fareline.cli import main

if __name__ == "__main__":
    main()
