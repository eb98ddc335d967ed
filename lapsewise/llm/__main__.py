"""CLI entry point for the corpus jobs: ``python -m lapsewise.llm JOB SOURCE [options]``."""

from lapsewise import cli

_OPTION_HELP = {
    "shards": "how many shards to fill",
    "vocabulary": "a BPE vocabulary in the JSON format of the tokenizers library",
    "window_words": "how many words in a row must repeat",
}

if __name__ == "__main__":
    cli.main(
        parser=cli.build_parser(["llm"], _OPTION_HELP, "Corpus preparation on Spark.")
    )
