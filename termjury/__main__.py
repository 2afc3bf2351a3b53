from termjury.cli import main

main()
