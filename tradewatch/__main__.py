from tradewatch.cli import main

main()
