"""Entry point for `spark-submit`. It takes the same arguments as `python -m pushtide`."""

from pushtide.cli import main

if __name__ == "__main__":
    main()
