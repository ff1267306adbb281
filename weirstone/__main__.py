from weirstone.cli import main

main()
