from hazecast.llm.cli import main

main()
