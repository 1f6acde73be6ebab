from forgetide.cli import main

main()
