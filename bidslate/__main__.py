from bidslate.cli import main

main()
