from orderloom.cli import main

main()
