from smeltline.cli import main

main()
