"""Command-line entry point for `python -m pushtide`."""

from pushtide.cli import main

if __name__ == "__main__":
    main()
