from tillcast.cli import main

main()
