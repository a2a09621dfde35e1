from tracklake.llm.cli import main

main()
