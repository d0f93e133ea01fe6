from dustline.cli import main

main()
