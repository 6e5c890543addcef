from poolbuy.cli import main

main()
