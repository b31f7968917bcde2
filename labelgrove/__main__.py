from labelgrove.cli import main

main()
