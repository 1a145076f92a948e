from slotcast.cli import main

main()
